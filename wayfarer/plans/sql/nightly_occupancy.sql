-- Stays and arrivals per facility and night, each reservation id counted once.
WITH stays AS (
    SELECT max(row(Year, StartDate, EndDate, FacilityID)) AS s
    FROM cleaned GROUP BY _line_id
),
dated AS (
    SELECT s[2] AS first_night, s[3] AS leaves, s[4] AS FacilityID FROM stays
),
nights AS (
    SELECT FacilityID, first_night, unnest(range(first_night, leaves, INTERVAL 1 DAY))::DATE AS night
    FROM dated WHERE leaves > first_night
)
SELECT FacilityID, night, count(*) AS Stays, count(*) FILTER (night = first_night) AS Arrivals
FROM nights GROUP BY FacilityID, night
