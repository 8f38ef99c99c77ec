"""Top-k rows per group that stays balanced when one group is huge."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def top_k_per_group(
    df: DataFrame,
    group_cols: list[str],
    order: list[Column],
    k: int,
    salt_of: Column,
    buckets: int = 64,
    rank_col: str = "rank",
) -> DataFrame:
    """Keep the first ``k`` rows of each group under ``order`` and number them.

    A plain window over the group would sort a whole group in one task. The
    rows are first cut into ``buckets`` salted sub-groups (``salt_of`` hashed),
    each keeps its own first ``k``; the group-wide ranking then sorts at most
    ``k * buckets`` survivors per group. ``order`` must be a total order so the
    ranking is deterministic.
    """
    salt = F.pmod(F.hash(salt_of), F.lit(buckets))
    local = Window.partitionBy(*group_cols, "_salt").orderBy(*order)
    survivors = (
        df.withColumn("_salt", salt)
        .withColumn("_local_rank", F.row_number().over(local))
        .filter(F.col("_local_rank") <= k)
        .drop("_local_rank", "_salt")
    )
    overall = Window.partitionBy(*group_cols).orderBy(*order)
    return survivors.withColumn(rank_col, F.row_number().over(overall)).filter(
        F.col(rank_col) <= k
    )
