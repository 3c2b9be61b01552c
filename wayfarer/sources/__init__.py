"""Readers for exports and lookup tables, and Year-partitioned stores."""
