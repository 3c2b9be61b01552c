-- Located customer ZIPs per year with centroid, reservations, mean distance and stay.
SELECT Year, CustomerZIP, max(CustomerLatitude) AS lat, max(CustomerLongitude) AS lng,
       count(*) AS Reservations, avg(DistanceTraveled) AS AvgDistance, avg(LengthOfStay) AS AvgNights
FROM cleaned WHERE CustomerLatitude IS NOT NULL GROUP BY Year, CustomerZIP
