-- Mean distance per listed customer state and year, with the change since the previous year.
WITH m AS (
    SELECT Year, CustomerState, avg(DistanceTraveled) AS AvgDistance
    FROM cleaned WHERE CustomerState IN (SELECT States FROM us_states)
    GROUP BY Year, CustomerState
)
SELECT Year, CustomerState, AvgDistance,
       lag(Year) OVER (PARTITION BY CustomerState ORDER BY Year) AS PrevYear,
       AvgDistance - lag(AvgDistance) OVER (PARTITION BY CustomerState ORDER BY Year) AS Change
FROM m
