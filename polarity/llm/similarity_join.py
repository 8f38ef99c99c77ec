"""Near-duplicate documents by a chosen-path similarity join.

Documents are sets of word shingles with minwise signatures. In each of several
independent trees, documents branch by the signature values that the node chooses,
so similar ones tend to stay together. Small nodes are compared exhaustively, larger
ones branch again. The number of trees follows from the recall that is wanted. Documents
that have a likely partner are compared again where they met, on their full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from polarity.llm.links import closest_links, components, groups, in_blocks
from polarity.llm.words import distinct_words, hashes, mix
from polarity.llm.workspace import Workspace, read, slices

#: Values of a signature, and documents of a node that are compared with each other.
SIGNATURE, NODE = 128, 2000
#: Children that a document goes to in each larger node, and levels before nodes that
#: do not get smaller are compared block by block.
BRANCHES, LEVELS = 2, 2
#: Different shingles that are counted in one go where full sets are compared.
SHINGLES = 2048

_ROWS = "path long, node long, component long, signature binary"


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``size`` words; of the whole text if shorter."""
    runs = max(1, len(words) - size + 1) if len(words) else 0
    value = np.zeros(runs, np.uint64)
    for at in range(min(size, len(words))):
        value = mix(value * np.uint64(0x9E3779B97F4A7C15) + words[at : at + runs])
    return np.unique(value)


def text_shingles(texts: pa.Array, size: int) -> list[np.ndarray]:
    distinct, places, bounds = distinct_words(texts)
    words = hashes(distinct)[places] if len(places) else np.zeros(0, np.uint64)
    return [shingles(words[a:b], size) for a, b in zip(bounds, bounds[1:], strict=False)]


_random = np.random.default_rng(7)
_FACTORS = _random.integers(0, 2**32, SIGNATURE, np.uint32) | np.uint32(1)
_SHIFTS = _random.integers(0, 2**32, SIGNATURE, np.uint32)


def signature(own: np.ndarray) -> np.ndarray:
    """The low half of the smallest value of each of ``SIGNATURE`` hash functions."""
    low = np.full(SIGNATURE, 2**32 - 1, np.uint32)
    for start in range(0, len(own), 2048):
        part = (own[start : start + 2048] >> np.uint64(32)).astype(np.uint32)
        np.minimum(low, (part[:, None] * _FACTORS + _SHIFTS).min(0), out=low)
    return low.astype(np.uint16)


def _signed(docs: DataFrame, size: int) -> DataFrame:
    """Size, two hashes and signature of every document's set."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = text_shingles(batch.column(1), size)
            keys = [np.array([mix(own + np.uint64(at)).sum() for own in sets], np.uint64) for at in (1, 2)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([len(own) for own in sets], pa.int64()),
                    *(pa.array(key.view(np.int64)) for key in keys),
                    pa.array([signature(own).tobytes() for own in sets], pa.binary()),
                ],
                ["doc_id", "n_shingles", "key", "key2", "signature"],
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        sign, "doc_id long, n_shingles long, key long, key2 long, signature binary"
    )


def _paths(paths: np.ndarray, signatures: np.ndarray, branch: int) -> np.ndarray:
    """Where documents at ``paths`` go: each path chooses one value of the signature."""
    chosen = mix(paths + np.uint64(branch + 1))
    values = signatures[np.arange(len(paths)), (chosen % np.uint64(SIGNATURE)).astype(np.int64)]
    return mix(chosen * np.uint64(3) + values)


def _table(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, SIGNATURE)


def _equal_values(signatures: np.ndarray) -> np.ndarray:
    """In how many values each two signatures agree, by the low byte of each value."""
    low = np.ascontiguousarray(signatures.astype(np.uint8))
    equal = np.empty((len(low), len(low)), np.int16)
    for at, one in enumerate(low):
        # Eight flags lie in a word. Sums of words hold the sums of their bytes, up to 16.
        words = (low == one).view(np.uint64).sum(1, dtype=np.uint64)
        equal[at] = (words * np.uint64(0x0101010101010101)) >> np.uint64(56)
    return equal


def _roots(nodes: DataFrame, trees: range) -> DataFrame:
    names = ["path", "node", "component", "signature"]

    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            table = _table(batch.column(2))
            for tree in trees:
                root = np.full(len(table), 1000 * (tree + 1), np.uint64)
                paths = pa.array(_paths(root, table, 0).view(np.int64))
                yield pa.RecordBatch.from_arrays([paths, *batch.columns], names)

    return nodes.select("node", "component", "signature").mapInArrow(plant, _ROWS)


def _compare(rows: DataFrame, similarity: float, most: int) -> DataFrame:
    """Of tree nodes of up to ``most`` documents, the documents with a likely partner in another
    component (``signature`` is null), and the documents of larger nodes on their next paths."""
    likely = SIGNATURE * (similarity - 4 * np.sqrt(similarity * (1 - similarity) / SIGNATURE))
    names = ["path", "node", "component", "signature"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, whole in groups(batches, most):
            component = table.column(2).to_numpy()
            if whole and (component == component[0]).all():
                continue
            signatures = _table(table.column(3))
            if whole:
                near = (_equal_values(signatures) >= likely) & (component[:, None] != component)
                met = table.select([0, 1, 2]).filter(pa.array(near.any(1)))
                if met.num_rows:
                    columns = [column.combine_chunks() for column in met.columns]
                    yield pa.RecordBatch.from_arrays([*columns, pa.nulls(met.num_rows, pa.binary())], names)
                continue
            for branch in range(BRANCHES):
                paths = _paths(table.column(0).to_numpy().view(np.uint64), signatures, branch)
                columns = [column.combine_chunks() for column in table.columns[1:]]
                yield pa.RecordBatch.from_arrays([pa.array(paths.view(np.int64)), *columns], names)

    grouped = rows.repartition("path").sortWithinPartitions("path")
    return grouped.mapInArrow(compare, _ROWS)


def tree_count(similarity: float, recall: float) -> int:
    """How many trees let two documents of this ``similarity`` meet with a chance of ``recall``."""
    missed = 0.0  # the chance that a pair as similar as asked gets lost below one node
    for _ in range(50):
        missed = (1 - similarity + similarity * missed) ** BRANCHES
    return ceil(log(1 - recall) / log(1 - similarity * (1 - missed)))


def candidate_links(work: Workspace, nodes: DataFrame, similarity: float, trees: range) -> DataFrame:
    """Where those of ``nodes`` (node, component, signature) meet that may reach ``similarity``
    with one of another component: rows (path, node, component). All likely pairs share a
    ``path``, but only their documents are written, not the pairs."""
    rows, found = _roots(nodes, trees), []
    for level in range(LEVELS + 1):
        compared = work.keep(_compare(rows, similarity, NODE if level < LEVELS else 1 << 40))
        found.append(compared.where("signature is null").select("path", "node", "component"))
        rows = compared.where("signature is not null")
        if rows.isEmpty():
            break
        if level == LEVELS - 1:
            # Nodes that stay large are near-copies of each other.
            rows = in_blocks(rows, "path", "node", NODE).select(
                F.col("cell").alias("path"), "node", "component", "signature"
            )
    return reduce(DataFrame.union, found)


def similar_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which two of ``sets``, each of distinct values, share ``percent`` of what either has."""
    sizes = np.array([len(own) for own in sets])
    _, place, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    number = np.cumsum(counts > 1) - 1
    several = np.flatnonzero(counts[place] > 1)
    place, owner = number[place[several]], np.repeat(np.arange(len(sets)), sizes)[several]
    order = np.argsort(place, kind="stable")
    place, owner = place[order], owner[order]
    shared = np.zeros((len(sets), len(sets)))
    for first in range(0, np.count_nonzero(counts > 1), SHINGLES):
        start, end = np.searchsorted(place, [first, first + SHINGLES])
        held = np.zeros((len(sets), place[end - 1] - first + 1), np.float32)
        held[owner[start:end], place[start:end] - first] = 1
        shared += held @ held.T
    np.fill_diagonal(shared, sizes)
    return (shared > 0) & (100 * shared >= percent * (sizes[:, None] + sizes - shared))


def confirm(texts: DataFrame, met: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (a, b) that join all components with similar ``texts`` (node, text) in one path of
    ``met`` (path, node, component). All documents of a path are compared on their full sets."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = [own.tobytes() for own in text_shingles(batch.column(3), size)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(sets, pa.binary())], ["path", "node", "component", "own"]
            )

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, _ in groups(collect(batches), 1 << 40):
            node, component = (table.column(at).to_numpy() for at in (1, 2))
            linked = similar_sets([np.frombuffer(own, np.uint64) for own in table.column(3).to_pylist()], percent)
            left, right = closest_links(1 - linked, 0)
            new = component[left] != component[right]
            yield pa.RecordBatch.from_arrays([pa.array(node[left[new]]), pa.array(node[right[new]])], ["a", "b"])

    rows = met.join(texts, "node").select("path", "node", "component", "text")
    return rows.repartition("path").sortWithinPartitions("path").mapInArrow(check, "a long, b long")


def group_near_duplicates(
    docs: DataFrame, size: int = 5, percent: int = 80, recall: float = 0.9995
) -> DataFrame:
    """Groups of documents of ``docs`` (doc_id, text) linked by similar sets of shingles.

    Two documents are linked when they share at least ``percent`` of the distinct runs of
    ``size`` words that either has; a shorter text is one run. Returns for every row
    ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id reachable by links) and
    ``kept`` (it is that document). Texts that are null or without words link with nothing,
    as do rows with a null id, whose component is null. Documents with equal sets are one
    node of the search, so copies cost nothing. The first tree links most of them; the others
    only look for links between different groups. Repeated rows have equal results.
    """
    work = Workspace(docs.sparkSession, "similarity")
    signed = work.keep(_signed(docs, size))
    first = signed.where("n_shingles > 0").groupBy("key", "key2").agg(F.min("doc_id").alias("node"))
    nodes = signed.join(first, ["key", "key2"]).where("doc_id = node").select("node", "signature")
    nodes, links, found = work.keep(nodes), None, None
    # Every round joins the texts by node, so they are shuffled once and kept in that order.
    texts = docs.select(F.col("doc_id").cast("long").alias("node"), F.col("text").cast("string"))
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = texts.where("node is not null").repartition(partitions, "node").persist(StorageLevel.DISK_ONLY)
    for trees in (range(1), range(1, tree_count(percent / 100, recall))):
        if found is None:
            placed = nodes.withColumn("component", F.col("node"))
        else:
            placed = nodes.join(found, "node", "left").withColumn(
                "component", F.coalesce("component", "node")
            )
        met = candidate_links(work, placed, percent / 100, trees)
        confirmed = work.keep(confirm(texts, met, size, percent))
        links = confirmed if links is None else links.union(confirmed)
        found = components(work, links)
    texts.unpersist()
    component = F.when(
        F.col("n_shingles") > 0, F.coalesce("component", "node")
    ).otherwise(F.col("doc_id"))
    return (
        signed.drop("signature")
        .join(first, ["key", "key2"], "left")
        .join(found, "node", "left")
        .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), component))
        .select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))
    )


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, by pairs of neighbouring words."""
    return group_near_duplicates(read(spark, tables_dir, "documents"), size=2)
