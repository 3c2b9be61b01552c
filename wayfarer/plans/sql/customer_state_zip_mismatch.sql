-- Reservations whose upper-cased customer state differs from the state of their ZIP.
SELECT c.CustomerState, z.state AS zip_state, count(*) AS Reservations
FROM cleaned c JOIN zip_centroids z ON c.CustomerZIP = z.zip
WHERE upper(c.CustomerState) IS DISTINCT FROM z.state
GROUP BY c.CustomerState, z.state
