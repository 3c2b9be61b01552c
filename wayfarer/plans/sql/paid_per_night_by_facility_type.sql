-- Mean amount paid per night per year and facility type, stays of one night or more.
SELECT c.Year, f.FacilityTypeDescription, count(*) AS Reservations,
       avg(CAST(c.TotalPaid AS DOUBLE) / c.LengthOfStay) AS AvgPaidPerNight
FROM cleaned c LEFT JOIN facilities f ON c.FacilityID = f.FacilityID
WHERE c.LengthOfStay >= 1 AND c.TotalPaid IS NOT NULL
GROUP BY c.Year, f.FacilityTypeDescription
