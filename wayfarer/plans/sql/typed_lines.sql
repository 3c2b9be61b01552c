-- Every export line typed by the cleaning rules, with its stay length; no line dropped.
WITH ws AS (
    SELECT ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) AS w
),
tr AS (
    SELECT
        r.HistoricalReservationID, r.SourceFile, r.OrgID AS t_org,
        TRY_CAST(substr(r.SourceFile, 1, 4) AS INTEGER) AS Year,
        NULLIF(trim(r.OrderNumber, ws.w), '') AS OrderNumber,
        NULLIF(trim(r.UseType, ws.w), '') AS UseType,
        trim(r.FacilityID, ws.w) AS t_facility,
        trim(r.FacilityZIP, ws.w) AS t_fzip,
        NULLIF(trim(r.FacilityState, ws.w), '') AS FacilityState,
        trim(r.FacilityLongitude, ws.w) AS t_flng,
        trim(r.FacilityLatitude, ws.w) AS t_flat,
        trim(r.CustomerZIP, ws.w) AS t_czip,
        NULLIF(trim(r.CustomerState, ws.w), '') AS CustomerState,
        trim(r.TotalPaid, ws.w) AS t_paid,
        trim(r.StartDate, ws.w) AS t_start,
        trim(r.EndDate, ws.w) AS t_end,
        trim(r.NumberOfPeople, ws.w) AS t_people,
        trim(r.Tent, ws.w) AS t_Tent,
        trim(r.Popup, ws.w) AS t_Popup,
        trim(r.Trailer, ws.w) AS t_Trailer,
        trim(r.RVMotorhome, ws.w) AS t_RVMotorhome,
        trim(r.Boat, ws.w) AS t_Boat,
        trim(r.Car, ws.w) AS t_Car,
        trim(r.FifthWheel, ws.w) AS t_FifthWheel,
        trim(r.Van, ws.w) AS t_Van,
        trim(r.CanoeKayak, ws.w) AS t_CanoeKayak,
        trim(r.BoatTrailer, ws.w) AS t_BoatTrailer,
        trim(r.PowerBoat, ws.w) AS t_PowerBoat,
        trim(r.PickupCamper, ws.w) AS t_PickupCamper,
        trim(r.LargeTentOver9x12, ws.w) AS t_LargeTentOver9x12,
        trim(r.SmallTent, ws.w) AS t_SmallTent
    FROM reservations r CROSS JOIN ws
),
zp AS (
    SELECT *,
        regexp_extract(t_fzip, '^([0-9]+)(-[0-9]{4}|\.0)?$', 1) AS d_fzip,
        regexp_extract(t_czip, '^([0-9]+)(-[0-9]{4}|\.0)?$', 1) AS d_czip
    FROM tr
),
typed AS (
    SELECT
        HistoricalReservationID, SourceFile,
        CASE WHEN regexp_matches(trim(t_org), '^([+-]?[0-9]+)(\.[0-9]+)?$')
             THEN TRY_CAST(regexp_extract(trim(t_org), '^([+-]?[0-9]+)', 1) AS INTEGER) END AS OrgID,
        Year, OrderNumber, UseType,
        CASE WHEN regexp_matches(t_facility, '^([+-]?[0-9]+)(\.[0-9]+)?$')
             THEN TRY_CAST(regexp_extract(t_facility, '^([+-]?[0-9]+)', 1) AS INTEGER) END AS FacilityID,
        CASE WHEN length(d_fzip) BETWEEN 3 AND 5 THEN lpad(d_fzip, 5, '0')
             WHEN length(d_fzip) BETWEEN 7 AND 9 THEN substr(lpad(d_fzip, 9, '0'), 1, 5) END AS FacilityZIP,
        FacilityState,
        CASE WHEN regexp_matches(t_flng, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
             THEN TRY_CAST(t_flng AS DOUBLE) END AS FacilityLongitude,
        CASE WHEN regexp_matches(t_flat, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
             THEN TRY_CAST(t_flat AS DOUBLE) END AS FacilityLatitude,
        CASE WHEN length(d_czip) BETWEEN 3 AND 5 THEN lpad(d_czip, 5, '0')
             WHEN length(d_czip) BETWEEN 7 AND 9 THEN substr(lpad(d_czip, 9, '0'), 1, 5) END AS CustomerZIP,
        CustomerState,
        CASE WHEN regexp_matches(t_paid, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
             THEN TRY_CAST(t_paid AS DECIMAL(12, 2)) END AS TotalPaid,
        CASE WHEN regexp_matches(t_start, '^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$')
             THEN TRY_CAST(substr(t_start, 1, 10) AS DATE) END AS StartDate,
        CASE WHEN regexp_matches(t_end, '^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$')
             THEN TRY_CAST(substr(t_end, 1, 10) AS DATE) END AS EndDate,
        CASE WHEN regexp_matches(t_people, '^([+-]?[0-9]+)(\.[0-9]+)?$')
             THEN TRY_CAST(regexp_extract(t_people, '^([+-]?[0-9]+)', 1) AS INTEGER) END AS NumberOfPeople,
        CASE WHEN regexp_matches(t_Tent, '^([+-]?[0-9]+)(\.[0-9]+)?$')
             THEN TRY_CAST(regexp_extract(t_Tent, '^([+-]?[0-9]+)', 1) AS INTEGER) END AS Tent,
        CASE WHEN regexp_matches(t_Popup, '^([+-]?[0-9]+)(\.[0-9]+)?$')
             THEN TRY_CAST(regexp_extract(t_Popup, '^([+-]?[0-9]+)', 1) AS INTEGER) END AS Popup,
        CASE WHEN regexp_matches(t_Trailer, '^([+-]?[0-9]+)(\.[0-9]+)?$')
             THEN TRY_CAST(regexp_extract(t_Trailer, '^([+-]?[0-9]+)', 1) AS INTEGER) END AS Trailer,
        CASE WHEN regexp_matches(t_RVMotorhome, '^([+-]?[0-9]+)(\.[0-9]+)?$')
             THEN TRY_CAST(regexp_extract(t_RVMotorhome, '^([+-]?[0-9]+)', 1) AS INTEGER) END AS RVMotorhome,
        CASE WHEN regexp_matches(t_Boat, '^([+-]?[0-9]+)(\.[0-9]+)?$')
             THEN TRY_CAST(regexp_extract(t_Boat, '^([+-]?[0-9]+)', 1) AS INTEGER) END AS Boat,
        CASE WHEN regexp_matches(t_Car, '^([+-]?[0-9]+)(\.[0-9]+)?$')
             THEN TRY_CAST(regexp_extract(t_Car, '^([+-]?[0-9]+)', 1) AS INTEGER) END AS Car,
        CASE WHEN regexp_matches(t_FifthWheel, '^([+-]?[0-9]+)(\.[0-9]+)?$')
             THEN TRY_CAST(regexp_extract(t_FifthWheel, '^([+-]?[0-9]+)', 1) AS INTEGER) END AS FifthWheel,
        CASE WHEN regexp_matches(t_Van, '^([+-]?[0-9]+)(\.[0-9]+)?$')
             THEN TRY_CAST(regexp_extract(t_Van, '^([+-]?[0-9]+)', 1) AS INTEGER) END AS Van,
        CASE WHEN regexp_matches(t_CanoeKayak, '^([+-]?[0-9]+)(\.[0-9]+)?$')
             THEN TRY_CAST(regexp_extract(t_CanoeKayak, '^([+-]?[0-9]+)', 1) AS INTEGER) END AS CanoeKayak,
        CASE WHEN regexp_matches(t_BoatTrailer, '^([+-]?[0-9]+)(\.[0-9]+)?$')
             THEN TRY_CAST(regexp_extract(t_BoatTrailer, '^([+-]?[0-9]+)', 1) AS INTEGER) END AS BoatTrailer,
        CASE WHEN regexp_matches(t_PowerBoat, '^([+-]?[0-9]+)(\.[0-9]+)?$')
             THEN TRY_CAST(regexp_extract(t_PowerBoat, '^([+-]?[0-9]+)', 1) AS INTEGER) END AS PowerBoat,
        CASE WHEN regexp_matches(t_PickupCamper, '^([+-]?[0-9]+)(\.[0-9]+)?$')
             THEN TRY_CAST(regexp_extract(t_PickupCamper, '^([+-]?[0-9]+)', 1) AS INTEGER) END AS PickupCamper,
        CASE WHEN regexp_matches(t_LargeTentOver9x12, '^([+-]?[0-9]+)(\.[0-9]+)?$')
             THEN TRY_CAST(regexp_extract(t_LargeTentOver9x12, '^([+-]?[0-9]+)', 1) AS INTEGER) END AS LargeTentOver9x12,
        CASE WHEN regexp_matches(t_SmallTent, '^([+-]?[0-9]+)(\.[0-9]+)?$')
             THEN TRY_CAST(regexp_extract(t_SmallTent, '^([+-]?[0-9]+)', 1) AS INTEGER) END AS SmallTent
    FROM zp
)
SELECT *, CAST(date_diff('day', StartDate, EndDate) AS INTEGER) AS LengthOfStay FROM typed
