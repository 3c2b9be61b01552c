-- Column values that differ between successive yearly files of one reservation.
WITH versions AS (
    SELECT HistoricalReservationID, TRY_CAST(substr(SourceFile, 1, 4) AS INTEGER) AS Year,
           max(COLUMNS(* EXCLUDE (HistoricalReservationID, SourceFile))) AS "\0"
    FROM reservations GROUP BY ALL
),
long AS (
    FROM versions UNPIVOT INCLUDE NULLS (
        NewValue FOR column_name IN (COLUMNS(* EXCLUDE (HistoricalReservationID, Year))))
),
compared AS (
    SELECT HistoricalReservationID, Year, column_name,
           lag(Year) OVER w AS PreviousYear, lag(NewValue) OVER w AS OldValue, NewValue
    FROM long WINDOW w AS (PARTITION BY HistoricalReservationID, column_name ORDER BY Year)
)
SELECT * FROM compared WHERE PreviousYear IS NOT NULL AND OldValue IS DISTINCT FROM NewValue
