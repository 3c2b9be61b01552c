-- Cleaned reservations, stated in plain SQL over `typed_lines` and the table
-- `zip_centroids`: required fields, stay filter, ZIP geocoding and Vincenty's
-- WGS-84 distance (twenty rounds) in miles.
WITH RECURSIVE kept AS (
    SELECT * FROM typed_lines
    WHERE OrderNumber IS NOT NULL AND FacilityID IS NOT NULL
      AND FacilityLongitude IS NOT NULL AND FacilityLatitude IS NOT NULL
      AND CustomerZIP IS NOT NULL AND CustomerState IS NOT NULL
      AND StartDate IS NOT NULL AND EndDate IS NOT NULL
      AND LengthOfStay < 17
),
cz AS (
    SELECT zip, min(lat) AS lat, min(lng) AS lng
    FROM zip_centroids WHERE regexp_matches(zip, '^[0-9]{5}$') GROUP BY zip
),
geo AS (
    SELECT k.*, cz.lat AS CustomerLatitude, cz.lng AS CustomerLongitude
    FROM kept k LEFT JOIN cz ON k.CustomerZIP = cz.zip
),
pairs AS (
    SELECT DISTINCT FacilityLatitude AS lat1, FacilityLongitude AS lng1,
           CustomerLatitude AS lat2, CustomerLongitude AS lng2
    FROM geo
    WHERE FacilityLatitude BETWEEN -90 AND 90 AND FacilityLongitude BETWEEN -180 AND 180
      AND CustomerLatitude BETWEEN -90 AND 90 AND CustomerLongitude BETWEEN -180 AND 180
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
SELECT
    g.HistoricalReservationID AS _line_id, g.SourceFile AS _source, g.OrgID AS _org,
    g.Year, g.OrderNumber, g.UseType, g.FacilityID, g.FacilityZIP, g.FacilityState,
    g.FacilityLongitude, g.FacilityLatitude, g.CustomerZIP, g.CustomerState, g.TotalPaid,
    g.StartDate, g.EndDate, g.NumberOfPeople,
    g.Tent, g.Popup, g.Trailer, g.RVMotorhome, g.Boat, g.Car, g.FifthWheel, g.Van,
    g.CanoeKayak, g.BoatTrailer, g.PowerBoat, g.PickupCamper, g.LargeTentOver9x12, g.SmallTent,
    g.LengthOfStay, g.CustomerLatitude, g.CustomerLongitude, d.miles AS DistanceTraveled
FROM geo g
LEFT JOIN dist d
  ON g.FacilityLatitude = d.lat1 AND g.FacilityLongitude = d.lng1
 AND g.CustomerLatitude = d.lat2 AND g.CustomerLongitude = d.lng2
