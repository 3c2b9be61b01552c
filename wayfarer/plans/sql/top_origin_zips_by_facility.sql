-- The five home ZIPs sending the most reservations to each facility, all years.
WITH c AS (SELECT FacilityID, CustomerZIP, count(*) AS Reservations FROM cleaned
           GROUP BY FacilityID, CustomerZIP),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY FacilityID
                                        ORDER BY Reservations DESC, CustomerZIP) AS INTEGER) AS rank
      FROM c)
SELECT FacilityID, rank, CustomerZIP, Reservations FROM r WHERE rank <= 5
