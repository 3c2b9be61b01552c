-- Reservations per year and stay length.
SELECT Year, LengthOfStay, count(*) AS Reservations
FROM cleaned GROUP BY Year, LengthOfStay ORDER BY Year, LengthOfStay
