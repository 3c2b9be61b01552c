-- Mean distance per year and customer state without trips to or from AK and HI.
SELECT Year, CustomerState, avg(DistanceTraveled) AS AvgDistance, count(*) AS Reservations
FROM cleaned
WHERE CustomerState NOT IN ('AK', 'HI') AND (FacilityState IS NULL OR FacilityState NOT IN ('AK', 'HI'))
GROUP BY Year, CustomerState
