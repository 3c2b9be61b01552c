-- Every export line as text with its year.
SELECT TRY_CAST(substr(SourceFile, 1, 4) AS INTEGER) AS Year, * FROM reservations
