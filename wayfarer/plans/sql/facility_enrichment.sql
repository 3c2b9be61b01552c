-- Every cleaned reservation with facility type, stay limit and reservable flag.
SELECT c.* EXCLUDE (_line_id, _source, _org), f.FacilityTypeDescription,
       TRY_CAST(NULLIF(regexp_extract(f.StayLimit, '([0-9]+)', 1), '') AS INTEGER) AS StayLimitDays,
       f.Reservable
FROM cleaned c LEFT JOIN facilities f ON c.FacilityID = f.FacilityID
