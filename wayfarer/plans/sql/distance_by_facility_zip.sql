-- Mean travel distance per year and facility ZIP; a null ZIP is its own group.
SELECT Year, FacilityZIP, avg(DistanceTraveled) AS AvgDistance
FROM cleaned GROUP BY Year, FacilityZIP
