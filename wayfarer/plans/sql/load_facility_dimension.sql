-- The typed facility dimension with parsed stay limits.
SELECT FacilityID,
       trim(FacilityName, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS FacilityName,
       FacilityTypeDescription, ParentOrgID,
       CASE WHEN NOT (FacilityLatitude = 0 AND FacilityLongitude = 0) OR FacilityLatitude IS NULL
                 OR FacilityLongitude IS NULL THEN FacilityLatitude END AS FacilityLatitude,
       CASE WHEN NOT (FacilityLatitude = 0 AND FacilityLongitude = 0) OR FacilityLatitude IS NULL
                 OR FacilityLongitude IS NULL THEN FacilityLongitude END AS FacilityLongitude,
       TRY_CAST(NULLIF(regexp_extract(StayLimit, '([0-9]+)', 1), '') AS INTEGER) AS StayLimitDays,
       Reservable, Enabled
FROM facilities
