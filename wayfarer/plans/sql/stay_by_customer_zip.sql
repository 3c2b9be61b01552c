-- Mean stay and reservations per year and CustomerZIP.
SELECT Year, CustomerZIP, avg(LengthOfStay) AS AvgNights, count(*) AS Reservations
FROM cleaned GROUP BY Year, CustomerZIP
