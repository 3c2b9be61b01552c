-- Mean stay and reservations per year and FacilityState.
SELECT Year, FacilityState, avg(LengthOfStay) AS AvgNights, count(*) AS Reservations
FROM cleaned GROUP BY Year, FacilityState
