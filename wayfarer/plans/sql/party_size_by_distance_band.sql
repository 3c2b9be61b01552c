-- Reservations, share of the year's located reservations and mean party size per
-- year and 500-mile distance band.
WITH b AS (
    SELECT Year, CAST(floor(DistanceTraveled / 500) AS INTEGER) AS band, count(*) AS Reservations,
           avg(NumberOfPeople) AS AvgPartySize
    FROM cleaned WHERE DistanceTraveled IS NOT NULL GROUP BY 1, 2
)
SELECT Year, band, CAST(band * 500 AS DOUBLE) AS band_start, Reservations,
       Reservations / sum(Reservations) OVER (PARTITION BY Year) AS share, AvgPartySize
FROM b
