-- Reservations and mean distance per year, customer state and facility state.
SELECT Year, CustomerState, FacilityState, count(*) AS Reservations,
       avg(DistanceTraveled) AS AvgDistance
FROM cleaned GROUP BY Year, CustomerState, FacilityState
