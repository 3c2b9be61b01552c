-- Reservations and mean distance per year and customer state.
SELECT Year, CustomerState, count(*) AS Reservations, avg(DistanceTraveled) AS AvgDistance
FROM cleaned GROUP BY Year, CustomerState
