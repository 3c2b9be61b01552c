-- Distinct export lines.
SELECT DISTINCT * FROM reservations
