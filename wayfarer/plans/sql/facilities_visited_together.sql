-- Pairs of facilities with the customers who stayed at both, each reservation id counted once.
WITH stays AS (
    SELECT _line_id, max(row(Year, StartDate, EndDate, FacilityID)) AS s FROM cleaned GROUP BY _line_id
),
visits AS (
    SELECT DISTINCT c.CustomerID, s.s[4] AS FacilityID
    FROM stays s JOIN reservation_customers c ON s._line_id = c.HistoricalReservationID
    WHERE c.CustomerID IS NOT NULL
),
sizes AS (
    SELECT FacilityID, count(*) AS n FROM visits GROUP BY FacilityID
)
SELECT a.FacilityID AS FacilityA, b.FacilityID AS FacilityB, count(*) AS SharedCustomers,
       any_value(x.n) AS CustomersA, any_value(y.n) AS CustomersB,
       count(*) / (any_value(x.n) + any_value(y.n) - count(*)) AS share
FROM visits a JOIN visits b ON a.CustomerID = b.CustomerID AND a.FacilityID < b.FacilityID
JOIN sizes x ON x.FacilityID = a.FacilityID JOIN sizes y ON y.FacilityID = b.FacilityID
GROUP BY a.FacilityID, b.FacilityID
