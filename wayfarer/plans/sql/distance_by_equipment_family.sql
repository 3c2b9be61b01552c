-- Mean distance and stay of reservations reporting each equipment family, per year.
WITH t AS (
    SELECT Year, DistanceTraveled, LengthOfStay, 'RV' AS family FROM cleaned
    WHERE coalesce(RVMotorhome, 0) + coalesce(FifthWheel, 0) > 0
    UNION ALL
    SELECT Year, DistanceTraveled, LengthOfStay, 'Tent' FROM cleaned
    WHERE coalesce(Tent, 0) + coalesce(SmallTent, 0) + coalesce(LargeTentOver9x12, 0) > 0
    UNION ALL
    SELECT Year, DistanceTraveled, LengthOfStay, 'Camper' FROM cleaned
    WHERE coalesce(PickupCamper, 0) + coalesce(Trailer, 0) + coalesce(Popup, 0) > 0
    UNION ALL
    SELECT Year, DistanceTraveled, LengthOfStay, 'Watercraft' FROM cleaned
    WHERE coalesce(BoatTrailer, 0) + coalesce(PowerBoat, 0) + coalesce(Boat, 0) + coalesce(CanoeKayak, 0) > 0
    UNION ALL
    SELECT Year, DistanceTraveled, LengthOfStay, 'Car' FROM cleaned
    WHERE coalesce(Car, 0) + coalesce(Van, 0) > 0
)
SELECT Year, family, count(*) AS Reservations, avg(DistanceTraveled) AS AvgDistance,
       avg(LengthOfStay) AS AvgNights
FROM t GROUP BY Year, family
