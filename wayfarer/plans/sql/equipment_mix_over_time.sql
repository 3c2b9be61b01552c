-- Yearly percentage shares of the five equipment families among equipment units.
WITH s AS (
    SELECT Year,
           coalesce(sum(RVMotorhome), 0) + coalesce(sum(FifthWheel), 0) AS RV,
           coalesce(sum(Tent), 0) + coalesce(sum(SmallTent), 0) + coalesce(sum(LargeTentOver9x12), 0) AS Tent,
           coalesce(sum(PickupCamper), 0) + coalesce(sum(Trailer), 0) + coalesce(sum(Popup), 0) AS Camper,
           coalesce(sum(BoatTrailer), 0) + coalesce(sum(PowerBoat), 0) + coalesce(sum(Boat), 0)
               + coalesce(sum(CanoeKayak), 0) AS Watercraft,
           coalesce(sum(Car), 0) + coalesce(sum(Van), 0) AS Car
    FROM cleaned GROUP BY Year
)
SELECT Year,
       CASE WHEN RV + Tent + Camper + Watercraft + Car <> 0 THEN 100.0 * RV / (RV + Tent + Camper + Watercraft + Car) END AS RV,
       CASE WHEN RV + Tent + Camper + Watercraft + Car <> 0 THEN 100.0 * Tent / (RV + Tent + Camper + Watercraft + Car) END AS Tent,
       CASE WHEN RV + Tent + Camper + Watercraft + Car <> 0 THEN 100.0 * Camper / (RV + Tent + Camper + Watercraft + Car) END AS Camper,
       CASE WHEN RV + Tent + Camper + Watercraft + Car <> 0 THEN 100.0 * Watercraft / (RV + Tent + Camper + Watercraft + Car) END AS Watercraft,
       CASE WHEN RV + Tent + Camper + Watercraft + Car <> 0 THEN 100.0 * Car / (RV + Tent + Camper + Watercraft + Car) END AS Car
FROM s
