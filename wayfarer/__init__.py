"""Spark jobs for campground reservation exports: cleaning, geocoding, travel
distance and stay-length reports, data-quality profiles and streaming ingest.

Subpackages: ``functions`` (column rules), ``sources`` (readers, lookups,
stores), ``operators`` (DataFrame transformations), ``plans`` (jobs over a
data folder) and ``streaming`` (Structured Streaming jobs).
"""

__version__ = "0.1.0"
