"""Stacking tables: by position for identical layouts, by name for yearly results."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame


def union_all(*dfs: DataFrame) -> DataFrame:
    """All rows of tables with the same column layout, bound by position, repeats kept."""
    if not dfs:
        raise ValueError("nothing to union")
    return reduce(DataFrame.union, dfs)


def stack_results(*dfs: DataFrame) -> DataFrame:
    """All rows of yearly results bound by column name; a missing column becomes null."""
    if not dfs:
        raise ValueError("nothing to stack")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)
