"""Column rules: parsing export text, geodesic distance, the normal distribution."""
