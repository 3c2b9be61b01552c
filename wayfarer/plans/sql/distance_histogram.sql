-- Reservations per 100-mile distance bin.
SELECT CAST(floor(DistanceTraveled / 100) * 100 AS DOUBLE) AS bin_start, count(*) AS Reservations
FROM cleaned WHERE DistanceTraveled IS NOT NULL GROUP BY 1
