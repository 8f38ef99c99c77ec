"""Grouping rows by a key in bounded memory, and connecting linked rows."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polarity.llm.workspace import Workspace


def groups(batches: Iterable[pa.RecordBatch], most: int) -> Iterator[tuple[pa.Table, bool]]:
    """The groups of two or more rows with equal first columns, from rows sorted by it,
    and whether each is whole. A group of more than ``most`` rows comes in parts."""
    held: list[pa.RecordBatch] = []
    key, rows, whole = None, 0, True
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(0).to_numpy()
        cuts = np.concatenate([[0], np.flatnonzero(np.diff(keys)) + 1, [len(keys)]])
        wanted = np.diff(cuts) > 1
        wanted[[0, -1]] = True  # these may go on in other batches
        for start, end in zip(cuts[:-1][wanted].tolist(), cuts[1:][wanted].tolist(), strict=True):
            if keys[start] != key:
                if rows > 1 or held and not whole:
                    yield pa.Table.from_batches(held), whole
                held, key, rows, whole = [], keys[start], 0, True
            while start < end:
                part = min(end - start, most + 1 - rows)
                held.append(batch.slice(start, part))
                start, rows = start + part, rows + part
                if rows > most:
                    yield pa.Table.from_batches(held), False
                    held, rows, whole = [], 0, False
    if rows > 1 or held and not whole:
        yield pa.Table.from_batches(held), whole


def in_blocks(rows: DataFrame, key: str, node: str, size: int) -> DataFrame:
    """Deal the rows of each ``key`` over pairs of blocks of about ``size / 2`` rows, so that
    every two rows meet in one ``cell``. ``block`` is the row's own and ``other`` the one it
    meets there."""
    blocks = rows.groupBy(key).agg(F.ceil(2 * F.count("*") / size).alias("blocks"))
    return (
        rows.join(blocks, key)
        .withColumn("block", F.pmod(F.xxhash64(node), "blocks"))
        .withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)")))
        .withColumn("cell", F.xxhash64(key, F.least("block", "other"), F.greatest("block", "other")))
        .drop("blocks")
    )


def closest_links(distance: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The closest pairs of rows that join all rows joined by distances up to ``most``: a
    minimum spanning tree of each set."""
    near = np.full(len(distance), 1 << 20)
    source, left, right = np.zeros(len(distance), np.int64), [], []
    outside = np.ones(len(distance), bool)
    for _ in range(len(distance)):
        row = int(np.where(outside, near, 1 << 30).argmin())
        if near[row] <= most:
            left.append(source[row])
            right.append(row)
        outside[row] = False
        closer = outside & (distance[row] < near)
        near[closer], source[closer] = distance[row][closer], row
    return np.array(left, np.int64), np.array(right, np.int64)


def components(work: Workspace, links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every node of ``links``
    (a, b) that is not its component's smallest.

    Every round links each node's larger neighbours, then the node and its smaller ones,
    to the smallest of them, until only stars are left. Minima are aggregated before they
    are shuffled, so a node with very many links is no burden.
    """
    stars = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    stars, state = work.keep(stars.where("a != b").distinct()), None
    while True:
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
        both = stars.union(stars.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        pairs = large.join(lowest, "a")
        small = pairs.select("a", F.col("low").alias("b")).union(
            pairs.where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        )
        before, stars, state = stars, work.keep(small.distinct()), now
        work.drop(before)
