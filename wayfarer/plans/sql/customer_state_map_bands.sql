-- Mean distance per year for the listed customer states with 500-mile bands up to 3500.
WITH m AS (
    SELECT Year, CustomerState, avg(DistanceTraveled) AS AvgDistance
    FROM cleaned WHERE CustomerState IN (SELECT States FROM us_states)
    GROUP BY Year, CustomerState
)
SELECT Year, CustomerState, AvgDistance,
       CAST(CASE WHEN AvgDistance IS NULL THEN NULL WHEN AvgDistance > 3500 THEN 8
                 WHEN AvgDistance = 3500 THEN 7 ELSE floor(AvgDistance / 500) + 1 END AS INTEGER) AS Band
FROM m ORDER BY Year, CustomerState
