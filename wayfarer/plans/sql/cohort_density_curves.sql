-- Normal density of each cohort's yearly means at 1,000 points from 150 to 950 miles.
WITH y AS (
    SELECT Year,
           avg(CASE WHEN LengthOfStay < 3 THEN DistanceTraveled END) AS short_mean,
           avg(CASE WHEN LengthOfStay > 2 THEN DistanceTraveled END) AS long_mean
    FROM cleaned GROUP BY Year
),
late AS (SELECT * FROM y WHERE Year NOT IN (SELECT Year FROM y ORDER BY Year LIMIT 2)),
m AS (
    SELECT 'short' AS cohort, short_mean AS mean FROM late WHERE short_mean IS NOT NULL
    UNION ALL
    SELECT 'long', long_mean FROM late WHERE long_mean IS NOT NULL
),
s AS (
    SELECT cohort, avg(mean) AS centre, stddev_pop(mean) * sqrt(count(*)) AS scale
    FROM m GROUP BY cohort
),
g AS (SELECT CAST(i AS INTEGER) AS i, 150 + i * (800.0 / 999) AS x FROM range(1000) t(i))
SELECT s.cohort, g.i, g.x,
       exp(-0.5 * ((g.x - s.centre) / s.scale) * ((g.x - s.centre) / s.scale))
           / (s.scale * sqrt(2 * pi())) AS density
FROM s, g WHERE s.scale > 0
