-- Reservations per positive stay length, all years.
SELECT LengthOfStay, count(*) AS Reservations FROM cleaned
WHERE LengthOfStay > 0 GROUP BY LengthOfStay
