-- Centre and scale across years of the yearly mean distance of short and long stays.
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
    SELECT cohort, count(*) AS n_years, avg(mean) AS centre,
           stddev_pop(mean) * sqrt(count(*)) AS scale
    FROM m GROUP BY cohort
)
SELECT c.cohort, CAST(coalesce(s.n_years, 0) AS BIGINT) AS n_years, s.centre, s.scale
FROM (VALUES ('short'), ('long')) c(cohort) LEFT JOIN s ON c.cohort = s.cohort
