-- Cleaned customer ZIPs without a centroid location.
SELECT c.CustomerZIP, (z.zip IS NOT NULL) AS in_table, count(*) AS Reservations,
       min(c.Year) AS first_year, max(c.Year) AS last_year
FROM cleaned c
LEFT JOIN (SELECT DISTINCT zip FROM zip_centroids) z ON c.CustomerZIP = z.zip
WHERE c.CustomerLatitude IS NULL
GROUP BY c.CustomerZIP, (z.zip IS NOT NULL)
