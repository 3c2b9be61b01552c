"""DataFrame transformations: cleaning, reports, statistics, trends, profiling, dedup, trips."""
