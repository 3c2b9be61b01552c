-- Present values and present values that fail their typing rule, per checked column and year;
-- a null is carried through the unpivot as chr(0).
WITH t AS (
    SELECT TRY_CAST(substr(SourceFile, 1, 4) AS INTEGER) AS Year,
           coalesce(COLUMNS(['FacilityID', 'NumberOfPeople', 'Tent', 'Popup', 'Trailer', 'RVMotorhome',
                             'Boat', 'Car', 'FifthWheel', 'Van', 'CanoeKayak', 'BoatTrailer',
                             'PowerBoat', 'PickupCamper', 'LargeTentOver9x12', 'SmallTent',
                             'FacilityLongitude', 'FacilityLatitude', 'TotalPaid', 'StartDate',
                             'EndDate', 'CustomerZIP', 'FacilityZIP']), chr(0)) AS "\0"
    FROM reservations
),
u AS (UNPIVOT t ON COLUMNS(* EXCLUDE (Year)) INTO NAME column_name VALUE v),
c AS (
    SELECT Year, column_name,
           CASE WHEN v <> chr(0) THEN trim(v, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) END AS s
    FROM u
),
k AS (
    SELECT Year, column_name, s,
           CASE WHEN column_name IN ('FacilityLongitude', 'FacilityLatitude')
                     THEN regexp_matches(s, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
                          AND TRY_CAST(s AS DOUBLE) IS NOT NULL
                WHEN column_name = 'TotalPaid'
                     THEN regexp_matches(s, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
                          AND TRY_CAST(s AS DECIMAL(12, 2)) IS NOT NULL
                WHEN column_name IN ('StartDate', 'EndDate')
                     THEN regexp_matches(s, '^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$')
                          AND TRY_CAST(substr(s, 1, 10) AS DATE) IS NOT NULL
                WHEN column_name IN ('CustomerZIP', 'FacilityZIP')
                     THEN length(regexp_extract(s, '^([0-9]+)(-[0-9]{4}|\.0)?$', 1)) BETWEEN 3 AND 5
                          OR length(regexp_extract(s, '^([0-9]+)(-[0-9]{4}|\.0)?$', 1)) BETWEEN 7 AND 9
                ELSE regexp_matches(s, '^([+-]?[0-9]+)(\.[0-9]+)?$')
                     AND TRY_CAST(regexp_extract(s, '^([+-]?[0-9]+)', 1) AS INTEGER) IS NOT NULL
           END AS valid
    FROM c
)
SELECT Year, column_name,
       count(*) FILTER (WHERE s IS NOT NULL AND s <> '') AS present,
       count(*) FILTER (WHERE s IS NOT NULL AND s <> '' AND NOT valid) AS invalid
FROM k GROUP BY Year, column_name
