"""Frequent terms in bounded memory (mergeable Misra-Gries summaries).

Each task keeps at most ``capacity`` counters while it streams its Arrow
batches; the per-task summaries are merged by one partially aggregated shuffle
and a final cut. With ``T`` tokens in total the reported estimate satisfies
``true <= est <= true + T / (capacity + 1)``, and every term with more than
``T / (capacity + 1)`` occurrences is reported.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polarity.sources.scratch import checkpoint_root

# The task-side code of this module is shipped with the job itself, so
# executors need pandas and pyarrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SUMMARY_SCHEMA = "term string, counter bigint, n_tokens bigint"


def _reduce(counts: pd.Series, capacity: int) -> pd.Series:
    """Misra-Gries reduction: subtract the (capacity+1)-th largest counter from
    all counters and keep the positive ones (at most ``capacity``)."""
    if len(counts) <= capacity:
        return counts
    cut = counts.nlargest(capacity + 1).iloc[-1]
    reduced = counts - cut
    return reduced[reduced > 0]


def _summarise(column: str, capacity: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        n_tokens = 0
        for batch in batches:
            lists = pa.array(batch[column], type=pa.list_(pa.string()))
            flat = pc.list_flatten(lists)
            n_tokens += len(flat)
            if len(flat) == 0:
                continue
            vc = pc.value_counts(flat)
            counts = pd.Series(
                vc.field("counts").to_numpy(zero_copy_only=False).astype("int64"),
                index=vc.field("values").to_pylist(),
            )
            summary = _reduce(summary.add(counts, fill_value=0).astype("int64"), capacity)
        out = pd.DataFrame({"term": summary.index.astype(object), "counter": summary.to_numpy()})
        out["n_tokens"] = 0
        # One extra row carries this task's token total.
        total = pd.DataFrame({"term": [None], "counter": [0], "n_tokens": [n_tokens]})
        yield pd.concat([out, total], ignore_index=True)

    return run


def frequent_terms(docs: DataFrame, tokens_col: str, capacity: int = 1000) -> DataFrame:
    """``term, est_count`` for at most ``capacity`` terms of the token arrays.

    Guarantee (``T`` = total tokens): every term occurring more than
    ``T / (capacity + 1)`` times is returned, and each estimate lies between
    the true count and the true count plus ``T / (capacity + 1)``.
    """
    partial = docs.select(tokens_col).mapInPandas(_summarise(tokens_col, capacity), SUMMARY_SCHEMA)
    checkpoint_root(docs.sparkSession)
    # The merged table is at most (tasks x capacity) rows. It is checkpointed
    # once so the corpus is read a single time; only the cut value and two
    # totals come back to the driver.
    merged = partial.groupBy("term").agg(
        F.sum("counter").alias("counter"), F.sum("n_tokens").alias("n_tokens")
    ).checkpoint(eager=True)
    terms = merged.filter(F.col("term").isNotNull())
    cut_rows = terms.orderBy(F.desc("counter"), F.asc("term")).limit(capacity + 1).collect()
    cut = int(cut_rows[capacity]["counter"]) if len(cut_rows) > capacity else 0
    kept = terms.select("term", (F.col("counter") - F.lit(cut)).alias("counter")).filter(
        F.col("counter") > 0
    )
    totals = merged.agg(F.sum("n_tokens").alias("t")).collect()[0]
    n_tokens = int(totals["t"] or 0)
    kept_mass = int(kept.agg(F.coalesce(F.sum("counter"), F.lit(0))).collect()[0][0])
    # Largest possible undercount of any term, from the mass removed by all cuts.
    slack = (n_tokens - kept_mass) // (capacity + 1)
    return kept.select("term", (F.col("counter") + F.lit(slack)).cast("bigint").alias("est_count"))
