-- Mean travel distance per year and customer state.
SELECT Year, CustomerState, avg(DistanceTraveled) AS AvgDistance
FROM cleaned GROUP BY Year, CustomerState
