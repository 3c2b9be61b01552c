-- Reservations, mean distance and stay per year and managing agency.
WITH a AS (
    SELECT o.OrgID, CASE WHEN o.OrgParentID IS NULL THEN o.OrgName ELSE p.OrgName END AS AgencyName
    FROM organizations o LEFT JOIN organizations p ON o.OrgParentID = p.OrgID
)
SELECT c.Year, a.AgencyName, count(*) AS Reservations, avg(c.DistanceTraveled) AS AvgDistance,
       avg(c.LengthOfStay) AS AvgNights
FROM cleaned c LEFT JOIN a ON c._org = a.OrgID
GROUP BY c.Year, a.AgencyName
