-- Pearson correlation of distance and nights per year and for all years (Year null).
WITH d AS (SELECT Year, DistanceTraveled AS x, CASE WHEN DistanceTraveled IS NOT NULL THEN CAST(LengthOfStay AS DOUBLE) END AS y
           FROM cleaned),
m AS (
    SELECT Year, count(x) AS n, var_pop(x) AS vx, var_pop(y) AS vy, covar_pop(x, y) AS cxy
    FROM d GROUP BY Year
    UNION ALL
    SELECT NULL, count(x), var_pop(x), var_pop(y), covar_pop(x, y) FROM d
)
SELECT CAST(Year AS INTEGER) AS Year, n,
       CASE WHEN n >= 2 AND vx > 0 AND vy > 0 THEN cxy / sqrt(vx * vy) END AS correlation
FROM m
