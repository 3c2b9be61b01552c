-- Yearly sums of the 14 equipment columns; a column without values sums to null.
SELECT Year,
       CAST(sum(Tent) AS BIGINT) AS Tent, CAST(sum(Popup) AS BIGINT) AS Popup,
       CAST(sum(Trailer) AS BIGINT) AS Trailer, CAST(sum(RVMotorhome) AS BIGINT) AS RVMotorhome,
       CAST(sum(Boat) AS BIGINT) AS Boat, CAST(sum(Car) AS BIGINT) AS Car,
       CAST(sum(FifthWheel) AS BIGINT) AS FifthWheel, CAST(sum(Van) AS BIGINT) AS Van,
       CAST(sum(CanoeKayak) AS BIGINT) AS CanoeKayak, CAST(sum(BoatTrailer) AS BIGINT) AS BoatTrailer,
       CAST(sum(PowerBoat) AS BIGINT) AS PowerBoat, CAST(sum(PickupCamper) AS BIGINT) AS PickupCamper,
       CAST(sum(LargeTentOver9x12) AS BIGINT) AS LargeTentOver9x12,
       CAST(sum(SmallTent) AS BIGINT) AS SmallTent
FROM cleaned GROUP BY Year
