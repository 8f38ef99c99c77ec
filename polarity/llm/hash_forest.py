"""Approximate nearest neighbours with a forest of hash prefixes.

Rows are dealt over shards of a fixed size, each with an index of its own. In every
tree of the index, rows have a long hash string and stand in the order of these
strings. A query finds the rows that share its longest prefixes and then goes up to
shorter prefixes in all trees together, until it has enough candidates; their exact
inner products decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from polarity.llm.vectors import CODE_BITS, codes, matrix, one_per_id
from polarity.llm.workspace import Workspace, read, slices

#: Rows of a shard, trees of its forest, and the share of a shard, counted with repeats
#: over the trees, that a query looks at.
SHARD_ROWS, TREES, CANDIDATES = 8_000, 8, 1.6


class Forest:
    """An index of ``rows``, searched by inner product."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray, longest: float, trees: int = TREES):
        self.ids, self.rows, self.trees = ids, rows, trees
        # One more dimension gives all rows the same length; then angles rank like products.
        rest = np.sqrt(np.maximum(0, longest**2 - (rows**2).sum(1)))
        own = codes(np.column_stack([rows, rest]), trees, seed=1)
        self.orders = [np.argsort(own[:, tree], kind="stable") for tree in range(trees)]
        self.sorted = [own[order, tree] for tree, order in enumerate(self.orders)]

    def candidates(self, queries: np.ndarray, wanted: float) -> Iterator[np.ndarray]:
        """For each query, the rows under the longest prefixes that hold ``wanted`` rows."""
        own = codes(np.column_stack([queries, np.zeros(len(queries))]), self.trees, seed=1)
        levels = np.arange(CODE_BITS // 2 + 1, dtype=np.uint64)  # bits of the prefix
        free = np.where(levels > 0, np.uint64(2**64 - 1) >> levels, np.uint64(2**64 - 1))
        low = np.stack([np.searchsorted(s, own[:, t, None] & ~free) for t, s in enumerate(self.sorted)])
        high = np.stack(
            [np.searchsorted(s, own[:, t, None] | free, "right") for t, s in enumerate(self.sorted)]
        )
        enough = (high - low).sum(0) >= wanted
        level = np.where(enough, np.arange(len(levels)), 0).max(1)
        for query, at in enumerate(level):
            yield np.unique(
                np.concatenate(
                    [
                        order[low[tree, query, at] : high[tree, query, at]]
                        for tree, order in enumerate(self.orders)
                    ]
                )
            )

    def search(self, ids: np.ndarray, queries: np.ndarray, k: int, wanted: float) -> Iterator[tuple]:
        """(query id, ids, scores) of the best ``k`` other rows found for each query."""
        for own, query, found in zip(ids, queries, self.candidates(queries, wanted), strict=True):
            found = found[self.ids[found] != own]
            scores = self.rows[found] @ query
            if len(found) > k:
                best = scores >= np.partition(scores, -k)[-k]
                found, scores = found[best], scores[best]
            best = np.lexsort((self.ids[found], -scores))[:k]
            yield own, self.ids[found[best]], scores[best]


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, share: float = CANDIDATES) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner products for every one of
    ``queries`` (both vec_id, embedding), without the query's own row.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; equal scores rank by
    id. Vectors that are null, zero or have a component that is null or not finite take no
    part, nor do rows without an id. A repeated id counts once, with its smallest vector.
    """
    spark = vectors.sparkSession
    work = Workspace(spark, "forest")
    rows = work.keep(one_per_id(vectors).groupBy("vec_id").agg(F.min("embedding").alias("embedding")))
    asked = one_per_id(queries).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    norm = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    count, longest = rows.agg(F.count("*"), F.sqrt(F.max(norm))).first()
    shards = max(1, -(-count // SHARD_ROWS))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, held, forest = None, [], None
        for batch in slices(batches):
            keys = 2 * batch.column(0).to_numpy() + batch.column(1).to_numpy()
            cuts = np.concatenate([[0], np.flatnonzero(np.diff(keys)) + 1, [len(keys)]])
            for start, end in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
                part = batch.slice(start, end - start)
                ids, own = part.column(2).to_numpy(), matrix(part.column(3))
                if keys[start] // 2 != shard:
                    shard, held, forest = keys[start] // 2, [], None
                if keys[start] % 2 == 0:
                    held.append((ids, own))
                    continue
                if not held:
                    continue
                if forest is None:
                    forest = Forest(*map(np.concatenate, zip(*held, strict=True)), longest)
                wanted = max(2 * k * TREES, share * len(forest.ids))
                found = list(forest.search(ids, own, k, wanted))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.repeat([row[0] for row in found], [len(row[1]) for row in found])),
                        pa.array(np.concatenate([row[1] for row in found])),
                        pa.array(np.concatenate([row[2] for row in found])),
                    ],
                    ["query_id", "vec_id", "score"],
                )

    own = F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("long").alias("shard")
    dealt = rows.select(own, F.lit(0).alias("kind"), "vec_id", "embedding")
    every = F.explode(F.expr(f"sequence(0L, {shards - 1}L)")).alias("shard")
    everywhere = asked.select(every, F.lit(1).alias("kind"), "vec_id", "embedding")
    together = dealt.union(everywhere).repartition("shard").sortWithinPartitions("shard", "kind")
    found = together.mapInArrow(search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth embedding."""
    vectors = read(spark, tables_dir, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))
