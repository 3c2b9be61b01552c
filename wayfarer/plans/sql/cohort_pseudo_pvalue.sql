-- Phi((long centre - short centre) / short scale) over the yearly cohort means, the two
-- earliest years dropped. Phi is the series 1/2 + phi(z) (z + z^3/3 + z^5/(3*5) + ...),
-- with (2k+1)!! written through lgamma; beyond |z| = 8 it is 0 or 1.
WITH y AS (
    SELECT Year,
           avg(CASE WHEN LengthOfStay < 3 THEN DistanceTraveled END) AS short_mean,
           avg(CASE WHEN LengthOfStay > 2 THEN DistanceTraveled END) AS long_mean
    FROM cleaned GROUP BY Year
),
late AS (SELECT * FROM y WHERE Year NOT IN (SELECT Year FROM y ORDER BY Year LIMIT 2)),
s AS (
    SELECT avg(short_mean) AS cs,
           stddev_pop(short_mean) * sqrt(count(short_mean)) AS ss,
           avg(long_mean) AS cl
    FROM late
),
z AS (SELECT CASE WHEN ss <> 0 THEN (cl - cs) / ss END AS z FROM s)
SELECT CASE WHEN z IS NULL THEN NULL WHEN z < -8 THEN 0.0 WHEN z > 8 THEN 1.0
            ELSE 0.5 + exp(-0.5 * z * z) / sqrt(2 * pi()) * list_sum(list_transform(range(200),
                 lambda k: CASE WHEN z = 0 THEN 0.0 ELSE sign(z) * exp((2 * k + 1) * ln(abs(z))
                      - ((k + 1) * ln(2) + lgamma(k + 1.5) - 0.5 * ln(pi()))) END)) END AS pseudo_p
FROM z
