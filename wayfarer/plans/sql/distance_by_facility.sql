-- Per year and facility: reservations, mean and largest distance, mean stay.
SELECT Year, FacilityID, count(*) AS Reservations, avg(DistanceTraveled) AS AvgDistance,
       max(DistanceTraveled) AS MaxDistance, avg(LengthOfStay) AS AvgNights
FROM cleaned GROUP BY Year, FacilityID
