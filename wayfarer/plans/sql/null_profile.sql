-- Lines per year and present (non-blank) values of every export column; a null is
-- carried through the unpivot as chr(0).
WITH t AS (
    SELECT TRY_CAST(substr(SourceFile, 1, 4) AS INTEGER) AS Year,
           coalesce(COLUMNS(* EXCLUDE (SourceFile))::VARCHAR, chr(0))
    FROM reservations
),
u AS (UNPIVOT t ON COLUMNS(* EXCLUDE (Year)) INTO NAME column_name VALUE v)
SELECT Year, column_name, count(*) AS rows,
       count(*) FILTER (WHERE v <> chr(0)
                        AND trim(v, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '')
           AS present
FROM u GROUP BY Year, column_name
