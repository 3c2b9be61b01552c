-- Export lines and distinct reservation ids per order day.
WITH d AS (
    SELECT CASE WHEN regexp_matches(trim(OrderDate), '^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$')
                THEN TRY_CAST(substr(trim(OrderDate), 1, 10) AS DATE) END AS order_day,
           HistoricalReservationID
    FROM reservations
)
SELECT order_day, count(*) AS Lines, count(DISTINCT HistoricalReservationID) AS Reservations
FROM d WHERE order_day IS NOT NULL GROUP BY order_day
