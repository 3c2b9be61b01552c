-- Mean stay and reservations per year and CustomerState.
SELECT Year, CustomerState, avg(LengthOfStay) AS AvgNights, count(*) AS Reservations
FROM cleaned GROUP BY Year, CustomerState
