-- Reservations, mean stay and distance per year and facility type.
SELECT c.Year, f.FacilityTypeDescription, count(*) AS Reservations,
       avg(c.LengthOfStay) AS AvgNights, avg(c.DistanceTraveled) AS AvgDistance
FROM cleaned c LEFT JOIN facilities f ON c.FacilityID = f.FacilityID
GROUP BY c.Year, f.FacilityTypeDescription
