-- Customers per year of their first stay and year of stay, each reservation id counted once.
WITH stays AS (
    SELECT _line_id, max(row(Year, StartDate, EndDate, FacilityID, FacilityLatitude, FacilityLongitude,
                             CustomerZIP, DistanceTraveled)) AS s
    FROM cleaned GROUP BY _line_id
),
owned AS (
    SELECT c.CustomerID, year(s.s[2])::INTEGER AS StayYear, s.s[8] AS miles
    FROM stays s JOIN reservation_customers c ON s._line_id = c.HistoricalReservationID
    WHERE c.CustomerID IS NOT NULL
),
first AS (
    SELECT CustomerID, min(StayYear) AS FirstYear FROM owned GROUP BY CustomerID
),
sizes AS (
    SELECT FirstYear, count(*) AS n FROM first GROUP BY FirstYear
)
SELECT f.FirstYear, o.StayYear, count(DISTINCT o.CustomerID) AS Customers,
       count(DISTINCT o.CustomerID) / any_value(z.n) AS share, avg(o.miles) AS AvgDistance
FROM owned o JOIN first f USING (CustomerID) JOIN sizes z ON z.FirstYear = f.FirstYear
GROUP BY f.FirstYear, o.StayYear
