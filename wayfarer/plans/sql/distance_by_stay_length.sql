-- Mean distance and reservations per stay length, all years.
SELECT LengthOfStay, avg(DistanceTraveled) AS AvgDistance, count(*) AS Reservations
FROM cleaned GROUP BY LengthOfStay
