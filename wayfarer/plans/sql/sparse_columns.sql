-- Export columns empty in some or all years, or under one percent filled.
WITH t AS (
    SELECT TRY_CAST(substr(SourceFile, 1, 4) AS INTEGER) AS Year,
           coalesce(COLUMNS(* EXCLUDE (SourceFile))::VARCHAR, chr(0))
    FROM reservations
),
u AS (UNPIVOT t ON COLUMNS(* EXCLUDE (Year)) INTO NAME column_name VALUE v),
p AS (
    SELECT Year, column_name, count(*) AS rows,
           count(*) FILTER (WHERE v <> chr(0)
                            AND trim(v, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '')
               AS present
    FROM u GROUP BY Year, column_name
)
SELECT column_name,
       count(*) FILTER (WHERE present = 0) AS years_empty,
       count(*) FILTER (WHERE present = 0) = count(*) AS empty_every_year,
       sum(present) / sum(rows) AS fill_ratio,
       sum(present) / sum(rows) < 0.01 AS under_one_percent,
       coalesce(list_sort(list(Year) FILTER (WHERE present = 0)), []::INTEGER[]) AS empty_years
FROM p GROUP BY column_name
