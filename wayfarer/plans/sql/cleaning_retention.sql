-- Lines per year before cleaning, after the required-field filter and kept, with a running total.
WITH t AS (
    SELECT Year,
           (OrderNumber IS NOT NULL AND FacilityID IS NOT NULL AND FacilityLongitude IS NOT NULL
            AND FacilityLatitude IS NOT NULL AND CustomerZIP IS NOT NULL AND CustomerState IS NOT NULL
            AND StartDate IS NOT NULL AND EndDate IS NOT NULL) AS req,
           LengthOfStay
    FROM typed_lines
),
y AS (
    SELECT Year, count(*) AS rows_before, count(*) FILTER (WHERE req) AS rows_required,
           count(*) FILTER (WHERE req AND LengthOfStay < 17) AS rows_kept
    FROM t GROUP BY Year
)
SELECT Year, rows_before, rows_required, rows_kept,
       CAST(rows_kept AS DOUBLE) / rows_before AS fraction_kept,
       CAST(sum(rows_kept) OVER (ORDER BY Year ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
           AS cumulative_kept
FROM y
