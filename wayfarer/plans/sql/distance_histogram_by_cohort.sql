-- 100-mile distance histograms of short and long stays with each bin's share of its cohort.
WITH b AS (
    SELECT CASE WHEN LengthOfStay < 3 THEN 'short' ELSE 'long' END AS cohort,
           CAST(floor(DistanceTraveled / 100) * 100 AS DOUBLE) AS bin_start, count(*) AS Reservations
    FROM cleaned WHERE DistanceTraveled IS NOT NULL GROUP BY 1, 2
)
SELECT cohort, bin_start, Reservations,
       Reservations / sum(Reservations) OVER (PARTITION BY cohort) AS share
FROM b
