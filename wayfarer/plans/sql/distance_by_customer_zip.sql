-- Mean travel distance per year and customer ZIP.
SELECT Year, CustomerZIP, avg(DistanceTraveled) AS AvgDistance
FROM cleaned GROUP BY Year, CustomerZIP
