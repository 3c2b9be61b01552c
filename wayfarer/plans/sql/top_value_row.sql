-- The export line with the largest Marinaboat value; ties to the smaller id, then file name.
WITH v AS (
    SELECT HistoricalReservationID, SourceFile, FacilityID, Park,
           CASE WHEN regexp_matches(trim(Marinaboat), '^([+-]?[0-9]+)(\.[0-9]+)?$')
                THEN TRY_CAST(regexp_extract(trim(Marinaboat), '^([+-]?[0-9]+)', 1) AS INTEGER) END AS value
    FROM reservations
)
SELECT * FROM v ORDER BY value DESC NULLS LAST, HistoricalReservationID NULLS LAST, SourceFile NULLS LAST
LIMIT 1
