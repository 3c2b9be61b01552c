-- Cleaned reservations reporting any equipment.
SELECT * EXCLUDE (_line_id, _source, _org) FROM cleaned
WHERE coalesce(Tent, Popup, Trailer, RVMotorhome, Boat, Car, FifthWheel, Van, CanoeKayak,
               BoatTrailer, PowerBoat, PickupCamper, LargeTentOver9x12, SmallTent) IS NOT NULL
