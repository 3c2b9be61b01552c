-- Mean travel distance per year and facility state; a null state is its own group.
SELECT Year, FacilityState, avg(DistanceTraveled) AS AvgDistance
FROM cleaned GROUP BY Year, FacilityState
