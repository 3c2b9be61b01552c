"""Jobs over a data folder: yearly stored reports, analyses and data-quality checks."""
