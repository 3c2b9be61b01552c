-- Welch's two-sample test of distance, stays under three nights against longer ones.
-- The normal distribution function is the series 1/2 + phi(z) (z + z^3/3 + z^5/(3*5) + ...),
-- with (2k+1)!! written through lgamma; beyond |z| = 8 it is 0 or 1.
WITH a AS (
    SELECT count(CASE WHEN LengthOfStay < 3 THEN DistanceTraveled END) AS n_short,
           avg(CASE WHEN LengthOfStay < 3 THEN DistanceTraveled END) AS mean_short,
           var_samp(CASE WHEN LengthOfStay < 3 THEN DistanceTraveled END) AS var_short,
           count(CASE WHEN LengthOfStay > 2 THEN DistanceTraveled END) AS n_long,
           avg(CASE WHEN LengthOfStay > 2 THEN DistanceTraveled END) AS mean_long,
           var_samp(CASE WHEN LengthOfStay > 2 THEN DistanceTraveled END) AS var_long
    FROM cleaned
),
t AS (
    SELECT *,
           CASE WHEN n_short >= 2 AND n_long >= 2 AND var_short / n_short + var_long / n_long > 0
                THEN (mean_short - mean_long) / sqrt(var_short / n_short + var_long / n_long) END AS t,
           CASE WHEN n_short >= 2 AND n_long >= 2 AND var_short / n_short + var_long / n_long > 0
                     AND (var_short / n_short) ^ 2 / (n_short - 1) + (var_long / n_long) ^ 2 / (n_long - 1) > 0
                THEN (var_short / n_short + var_long / n_long) ^ 2
                     / ((var_short / n_short) ^ 2 / (n_short - 1) + (var_long / n_long) ^ 2 / (n_long - 1))
           END AS df
    FROM a
),
z AS (SELECT *, abs(t) AS z FROM t)
SELECT n_short, mean_short, var_short, n_long, mean_long, var_long, t, df,
       2 * (1 - CASE WHEN z IS NULL THEN NULL WHEN z > 8 THEN 1.0
                     ELSE 0.5 + exp(-0.5 * z * z) / sqrt(2 * pi()) * list_sum(list_transform(range(200),
                          lambda k: CASE WHEN z = 0 THEN 0.0 ELSE exp((2 * k + 1) * ln(z)
                               - ((k + 1) * ln(2) + lgamma(k + 1.5) - 0.5 * ln(pi()))) END)) END) AS p_value
FROM z
