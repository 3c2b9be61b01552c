-- Distance statistics per customer state over all years.
SELECT CustomerState, count(*) AS Reservations, avg(DistanceTraveled) AS AvgDistance,
       stddev_samp(DistanceTraveled) AS StddevDistance
FROM cleaned GROUP BY CustomerState
