-- Least-squares line of distance against nights per year.
WITH m AS (
    SELECT Year, count(DistanceTraveled) AS n, avg(CAST(LengthOfStay AS DOUBLE)) FILTER (DistanceTraveled IS NOT NULL) AS mx, avg(DistanceTraveled) AS my,
           var_pop(CAST(LengthOfStay AS DOUBLE)) FILTER (DistanceTraveled IS NOT NULL) AS vx, var_pop(DistanceTraveled) AS vy,
           covar_pop(CAST(LengthOfStay AS DOUBLE), DistanceTraveled) AS cxy
    FROM cleaned GROUP BY Year
)
SELECT Year, n,
       CASE WHEN n >= 2 AND vx > 0 THEN cxy / vx END AS slope,
       CASE WHEN n >= 2 AND vx > 0 THEN my - cxy / vx * mx END AS intercept,
       CASE WHEN n >= 2 AND vx > 0 AND vy > 0 THEN cxy * cxy / (vx * vy) END AS r2
FROM m
