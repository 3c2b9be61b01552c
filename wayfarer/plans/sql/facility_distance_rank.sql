-- Facilities ranked by mean customer distance within facility state and year.
WITH m AS (
    SELECT Year, FacilityState, FacilityID, avg(DistanceTraveled) AS AvgDistance, count(*) AS Reservations
    FROM cleaned WHERE FacilityState IS NOT NULL GROUP BY Year, FacilityState, FacilityID
)
SELECT Year, FacilityState, FacilityID, AvgDistance, Reservations,
       CAST(row_number() OVER (PARTITION BY Year, FacilityState
                               ORDER BY AvgDistance DESC NULLS LAST, FacilityID) AS INTEGER) AS rank
FROM m
