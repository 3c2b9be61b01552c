-- Every distinct raw customer ZIP text, its normalised code and line count.
WITH d AS (
    SELECT CustomerZIP AS raw_zip,
           regexp_extract(trim(CustomerZIP, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                          '^([0-9]+)(-[0-9]{4}|\.0)?$', 1) AS digits,
           count(*) AS Lines
    FROM reservations GROUP BY CustomerZIP
)
SELECT raw_zip,
       CASE WHEN length(digits) BETWEEN 3 AND 5 THEN lpad(digits, 5, '0')
            WHEN length(digits) BETWEEN 7 AND 9 THEN substr(lpad(digits, 9, '0'), 1, 5) END AS normalized,
       Lines
FROM d
