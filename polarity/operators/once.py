"""Expressions that are too expensive to be computed more than once a row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def computed_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """``df`` with column ``name``, whose value is computed once for each row.

    The optimizer copies a column's expression into every later filter and projection that
    uses it, so a filter on parsed JSON parses it again. It does not do so through the
    generator that this column comes from, which gives one row for each row.
    """
    return df.select("*", F.explode_outer(F.array(value)).alias(name))
