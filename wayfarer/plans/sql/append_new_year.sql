-- Every cleaned reservation.
SELECT * EXCLUDE (_line_id, _source, _org) FROM cleaned
