-- Columns, types (in Spark SQL names) and row counts of the five input tables, and the
-- export's lines per file.
WITH cols AS (
    SELECT table_name, column_name, CAST(column_index AS INTEGER) AS position,
           CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'bigint'
                          WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double'
                          WHEN 'BOOLEAN' THEN 'boolean' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
                          WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(data_type) END AS data_type
    FROM duckdb_columns()
    WHERE table_name IN ('reservations', 'facilities', 'zip_centroids', 'us_states', 'organizations')
),
counts AS (
    SELECT 'reservations' AS t, count(*) AS n FROM reservations
    UNION ALL SELECT 'facilities', count(*) FROM facilities
    UNION ALL SELECT 'zip_centroids', count(*) FROM zip_centroids
    UNION ALL SELECT 'us_states', count(*) FROM us_states
    UNION ALL SELECT 'organizations', count(*) FROM organizations
)
SELECT c.table_name, c.column_name, c.position, c.data_type, k.n AS row_count
FROM cols c JOIN counts k ON c.table_name = k.t
UNION ALL
SELECT 'reservations/' || coalesce(SourceFile, ''), NULL, 0, NULL, count(*)
FROM reservations GROUP BY SourceFile
