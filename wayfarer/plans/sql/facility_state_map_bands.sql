-- Mean distance per year for the listed facility states with 500-mile bands up to 2000.
WITH m AS (
    SELECT Year, FacilityState, avg(DistanceTraveled) AS AvgDistance
    FROM cleaned WHERE FacilityState IN (SELECT States FROM us_states)
    GROUP BY Year, FacilityState
)
SELECT Year, FacilityState, AvgDistance,
       CAST(CASE WHEN AvgDistance IS NULL THEN NULL WHEN AvgDistance > 2000 THEN 5
                 WHEN AvgDistance = 2000 THEN 4 ELSE floor(AvgDistance / 500) + 1 END AS INTEGER) AS Band
FROM m ORDER BY Year, FacilityState
