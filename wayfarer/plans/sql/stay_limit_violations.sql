-- Stays over the facility's stated limit per year and facility.
WITH j AS (
    SELECT c.Year, c.FacilityID, c.LengthOfStay,
           TRY_CAST(NULLIF(regexp_extract(f.StayLimit, '([0-9]+)', 1), '') AS INTEGER) AS StayLimitDays
    FROM cleaned c JOIN facilities f ON c.FacilityID = f.FacilityID
)
SELECT Year, FacilityID, StayLimitDays, count(*) AS Reservations,
       count(*) FILTER (WHERE LengthOfStay > StayLimitDays) AS OverLimit,
       count(*) FILTER (WHERE LengthOfStay > StayLimitDays) / count(*) AS share
FROM j WHERE StayLimitDays IS NOT NULL GROUP BY Year, FacilityID, StayLimitDays
