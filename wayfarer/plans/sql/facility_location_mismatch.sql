-- Facility points used by cleaned reservations and their Vincenty distance (twenty rounds,
-- miles) from the facility table's stored location; null without a match or a location.
WITH RECURSIVE pts AS (
    SELECT FacilityID, FacilityLatitude, FacilityLongitude, count(*) AS Reservations
    FROM cleaned GROUP BY FacilityID, FacilityLatitude, FacilityLongitude
),
j AS (
    SELECT p.*, f.FacilityLatitude AS flat, f.FacilityLongitude AS flng
    FROM pts p LEFT JOIN facilities f ON p.FacilityID = f.FacilityID
        AND NOT (f.FacilityLatitude = 0 AND f.FacilityLongitude = 0)
),
pairs AS (
    SELECT DISTINCT FacilityLatitude AS lat1, FacilityLongitude AS lng1, flat AS lat2, flng AS lng2
    FROM j
    WHERE FacilityLatitude BETWEEN -90 AND 90 AND FacilityLongitude BETWEEN -180 AND 180
      AND flat BETWEEN -90 AND 90 AND flng BETWEEN -180 AND 180
),
start AS (
    SELECT lat1, lng1, lat2, lng2,
           radians(lng2 - lng1) AS big_l,
           atan((1 - 1 / 298.257223563) * tan(radians(lat1))) AS u1,
           atan((1 - 1 / 298.257223563) * tan(radians(lat2))) AS u2
    FROM pairs
),
vin(lat1, lng1, lat2, lng2, big_l, su1, cu1, su2, cu2, f, lam, k) AS (
    SELECT lat1, lng1, lat2, lng2, big_l, sin(u1), cos(u1), sin(u2), cos(u2),
           1 / 298.257223563, big_l, 0
    FROM start
    UNION ALL
    SELECT lat1, lng1, lat2, lng2, big_l, su1, cu1, su2, cu2, f,
           big_l + (1 - cc) * f * sin_a
               * (sig + cc * sin_s * (c2sm + cc * cos_s * (-1 + 2 * c2sm * c2sm))),
           k + 1
    FROM (
        SELECT *, f / 16 * cos2a * (4 + f * (4 - 3 * cos2a)) AS cc FROM (
        SELECT *, coalesce(cos_s - 2 * su1 * su2 / nullif(cos2a, 0), 0) AS c2sm FROM (
        SELECT *, 1 - sin_a * sin_a AS cos2a FROM (
        SELECT *, atan2(sin_s, cos_s) AS sig,
               coalesce(cu1 * cu2 * sl / nullif(sin_s, 0), 0) AS sin_a FROM (
        SELECT *,
               sqrt((cu2 * sl) * (cu2 * sl)
                    + (cu1 * su2 - su1 * cu2 * cl) * (cu1 * su2 - su1 * cu2 * cl)) AS sin_s,
               su1 * su2 + cu1 * cu2 * cl AS cos_s FROM (
        SELECT *, sin(lam) AS sl, cos(lam) AS cl FROM vin WHERE k < 20
        ) a) b) c) d) e
    ) g
),
last AS (
    SELECT *, cos2a * (6378137.0 * 6378137.0 - b * b) / (b * b) AS usq FROM (
        SELECT *, (1 - 1 / 298.257223563) * 6378137.0 AS b FROM (
        SELECT *, f / 16 * cos2a * (4 + f * (4 - 3 * cos2a)) AS cc FROM (
        SELECT *, coalesce(cos_s - 2 * su1 * su2 / nullif(cos2a, 0), 0) AS c2sm FROM (
        SELECT *, 1 - sin_a * sin_a AS cos2a FROM (
        SELECT *, atan2(sin_s, cos_s) AS sig,
               coalesce(cu1 * cu2 * sl / nullif(sin_s, 0), 0) AS sin_a FROM (
        SELECT *,
               sqrt((cu2 * sl) * (cu2 * sl)
                    + (cu1 * su2 - su1 * cu2 * cl) * (cu1 * su2 - su1 * cu2 * cl)) AS sin_s,
               su1 * su2 + cu1 * cu2 * cl AS cos_s FROM (
        SELECT *, sin(lam) AS sl, cos(lam) AS cl FROM vin WHERE k = 20
        ) a) b) c) d) e
        ) g
    ) h
),
dist AS (
    SELECT lat1, lng1, lat2, lng2,
           b * big_a * (sig - big_b * sin_s * (c2sm + big_b / 4 * (
               cos_s * (-1 + 2 * c2sm * c2sm)
               - big_b / 6 * c2sm * (-3 + 4 * sin_s * sin_s) * (-3 + 4 * c2sm * c2sm))))
           / 1609.344 AS miles
    FROM (
        SELECT *,
               1 + usq / 16384 * (4096 + usq * (-768 + usq * (320 - 175 * usq))) AS big_a,
               usq / 1024 * (256 + usq * (-128 + usq * (74 - 47 * usq))) AS big_b
        FROM last
    ) m
)
SELECT j.FacilityID, j.FacilityLatitude, j.FacilityLongitude, j.Reservations, d.miles AS MilesFromListed
FROM j LEFT JOIN dist d
  ON j.FacilityLatitude = d.lat1 AND j.FacilityLongitude = d.lng1 AND j.flat = d.lat2 AND j.flng = d.lng2
