"""Near-duplicate vectors from a neighbour graph that is refined step by step.

Every vector starts with neighbours from random orders, as many as its label needs to bring
similar vectors together; labels for which that is no less work are compared whole. Then the
neighbours of each vector are compared with each other, which finds neighbours of neighbours.
A vector lists its best neighbours inside and outside its own group of duplicates, so a
large group does not hide the links to others. Rounds go on, with more orders each, until one
joins no more groups and an audit of a sample against all vectors finds few links missing.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count
from math import acos, log, pi

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from polarity.llm.links import components, groups, in_blocks
from polarity.llm.vectors import codes, matrix, one_per_id
from polarity.llm.workspace import Workspace, read, slices

#: Neighbours on a list, and rows next to each other in an order that are compared.
NEIGHBOURS, WINDOW = 8, 256
#: Vectors that are audited, and the share of those with duplicates whose duplicates must all
#: be in their group. The orders of one round are to find this share of the links, too.
AUDITED, RECALL = 1000, 0.99
#: Vectors compared in one task when all pairs count.
BLOCK = 2000

_LINKS = "a long, b long, cosine double"


def _unit(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    rows = matrix(column)
    rows /= np.abs(rows).max(1, keepdims=True)
    return rows / np.sqrt((rows**2).sum(1, keepdims=True))


def _best(nodes: np.ndarray, component: np.ndarray, rows: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The best neighbours that each of some vectors has among the others, inside and outside
    its component."""
    distance = -(rows @ rows.T)
    inside = component[:, None] == component
    outside = ~inside
    np.fill_diagonal(inside, False)
    k = min(NEIGHBOURS, len(nodes) - 1)
    for wanted in (inside, outside):
        if not wanted.any():
            continue
        own = np.where(wanted, distance, 2)
        best = np.argpartition(own, k - 1, axis=1)[:, :k]
        values = np.take_along_axis(own, best, 1).ravel()
        keep = values < 2
        left, right = np.repeat(nodes, k)[keep], nodes[best].ravel()[keep]
        yield pa.RecordBatch.from_arrays(
            [pa.array(left), pa.array(right), pa.array(-values[keep])], ["a", "b", "cosine"]
        )


def _compare(rows: DataFrame, most: int) -> DataFrame:
    """The best neighbours within each ``meeting`` (meeting, node, component, embedding), or
    within parts of ``most`` rows of it."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, _ in groups(batches, most):
            if len(table) > 1:
                yield from _best(table.column(1).to_numpy(), table.column(2).to_numpy(), _unit(table.column(3)))

    grouped = rows.select("meeting", "node", "component", "embedding").repartition("meeting")
    return grouped.sortWithinPartitions("meeting").mapInArrow(compare, _LINKS)


def _with_orders(nodes: DataFrame, similarity: float) -> DataFrame:
    """Add the ``orders`` that the label of each vector needs in a round, and the ``cells`` that
    each vector would meet if all pairs were compared.

    Two vectors come into one window if they lie on the same side of the hyperplanes that cut
    the label down to its size. The more rows a label has, the more orders that takes.
    """
    side = 1 - acos(max(-1.0, min(1.0, similarity))) / pi
    planes = F.greatest(F.lit(0.0), F.log2(F.col("rows") / WINDOW)) + 1
    met = F.least(F.lit(0.9), F.pow(F.lit(side), planes))
    sizes = nodes.groupBy("label").agg(F.count("*").alias("rows"))
    needed = sizes.select(
        "label",
        F.ceil(F.lit(log(1 - RECALL)) / F.log(1 - met)).alias("orders"),
        F.ceil(2 * F.col("rows") / BLOCK).alias("cells"),
    )
    return nodes.join(needed, "label")


def _random_orders(nodes: DataFrame, turn: int) -> DataFrame:
    """Neighbours by the order of hyperplane codes, within each label. Every ``turn`` has new
    hyperplanes."""
    names = ["order", "label", "code", "node", "component", "embedding"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows, orders = _unit(batch.column(3)), turn * batch.column(4).to_numpy()
            for order in range(orders.max()):
                code = (codes(rows, 1, seed=1000 * turn + order)[:, 0] >> np.uint64(1)).astype(np.int64)
                columns = [pa.array(np.full(len(rows), order)), batch.column(1), pa.array(code)]
                coded = pa.RecordBatch.from_arrays(
                    [*columns, batch.column(0), batch.column(2), batch.column(3)], names
                )
                yield coded.filter(pa.array(order < orders))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, WINDOW):
            order, label, _, node, component = (batch.column(at).to_numpy() for at in range(5))
            cuts = np.flatnonzero((np.diff(order) != 0) | (np.diff(label) != 0)) + 1
            for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(node)], strict=True):
                if end - start > 1:
                    rows = _unit(batch.column(5).slice(start, end - start))
                    yield from _best(node[start:end], component[start:end], rows)

    kind = nodes.schema["embedding"].dataType.simpleString()
    coded = nodes.select("node", "label", "component", "embedding", "orders").mapInArrow(
        encode, f"order long, label long, code long, node long, component long, embedding {kind}"
    )
    ordered = coded.repartitionByRange("order", "label", "code")
    return ordered.sortWithinPartitions("order", "label", "code").mapInArrow(compare, _LINKS)


def _all_pairs(nodes: DataFrame) -> DataFrame:
    """Neighbours among all vectors of each label."""
    return _compare(in_blocks(nodes, "label", "node", BLOCK).withColumnRenamed("cell", "meeting"), 1 << 40)


def _keep_best(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """The ``NEIGHBOURS`` best links of every vector inside its component, and as many to others
    (``apart``)."""
    best = Window.partitionBy("a", "apart").orderBy(F.desc("cosine"), "b")
    of = nodes.select("node", "component")
    once = links.groupBy("a", "b").agg(F.max("cosine").alias("cosine"))
    placed = once.join(of.toDF("a", "own"), "a").join(of.toDF("b", "other"), "b")
    ranked = placed.withColumn("apart", F.col("own") != F.col("other")).withColumn("place", F.row_number().over(best))
    return ranked.where(F.col("place") <= NEIGHBOURS).select("a", "b", "cosine", "apart")


def _neighbours_of_neighbours(graph: DataFrame, nodes: DataFrame) -> DataFrame:
    """Compare the neighbours of every vector, in both directions, with each other."""
    meetings = graph.select(F.col("a").alias("meeting"), F.col("b").alias("node")).union(
        graph.select(F.col("b").alias("meeting"), F.col("a").alias("node"))
    )
    return _compare(meetings.distinct().join(nodes.select("node", "component", "embedding"), "node"), WINDOW)


def _count_links(nodes: DataFrame, found: DataFrame, similarity: float) -> DataFrame:
    """``node`` and ``links``: its duplicates among all vectors of its component."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, _ in groups(batches, 1 << 40):
            node, copies, block = (table.column(at).to_numpy() for at in (1, 2, 3))
            rows = _unit(table.column(4))
            # Rows of one block also share the block's own cell; they are counted there.
            mixed = len(np.unique(block)) > 1
            total = np.zeros(len(node), np.int64)
            for start in range(0, len(node), 500):
                part = slice(start, start + 500)
                close = rows[part] @ rows.T >= similarity
                close &= node[part, None] != node
                if mixed:
                    close &= block[part, None] != block
                total[part] = close @ copies
            yield pa.RecordBatch.from_arrays([pa.array(node), pa.array(total)], ["node", "links"])

    own = found.union(found.select("component", "component")).distinct()
    dealt = in_blocks(nodes.join(own, "node"), "component", "node", BLOCK)
    cells = dealt.select("cell", "node", "copies", "block", "embedding").repartition("cell")
    counted = cells.sortWithinPartitions("cell").mapInArrow(count, "node long, links long")
    return counted.groupBy("node").agg(F.sum("links").alias("links"))


def _audit(nodes: DataFrame, similarity: float) -> float:
    """The share of a sample of vectors with duplicates that have them all in their component."""
    sample = nodes.orderBy(F.xxhash64("node")).limit(AUDITED)
    sample = sample.select("node", "label", "component", "embedding").collect()
    if not sample:
        return 1.0
    ids, labels, component = (np.array([row[at] for row in sample]) for at in range(3))
    vectors = _unit(pa.array([row.embedding for row in sample]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        linked, missed = np.zeros(len(ids), bool), np.zeros(len(ids), bool)
        for batch in slices(batches):
            node, label, own = (batch.column(at).to_numpy()[:, None] for at in range(3))
            close = (_unit(batch.column(3)) @ vectors.T >= similarity) & (label == labels) & (node != ids)
            linked |= close.any(0)
            missed |= (close & (own != component)).any(0)
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids[linked]), pa.array(missed[linked])], ["node", "missed"]
        )

    found = nodes.select("node", "label", "component", "embedding").mapInArrow(find, "node long, missed boolean")
    whole = found.groupBy("node").agg((~F.max("missed")).cast("int").alias("whole")).agg(F.avg("whole"))
    share = whole.first()[0]
    return 1.0 if share is None else share


def group_vectors(vectors: DataFrame, similarity: float = 0.93) -> DataFrame:
    """Link vectors of ``vectors`` (vec_id, embedding, label) of equal label whose cosine is at
    least ``similarity``.

    Returns for every row ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (the smallest id reachable by links) and ``kept`` (it is that vector).
    Vectors that are null, zero or have a component that is null or not finite link with
    nothing, nor do rows without a label or id. Equal vectors are one node of the graph.
    Rows with equal ids, label and vector count as one vector.
    """
    work = Workspace(vectors.sparkSession, "neighbours")
    usable = one_per_id(vectors, F.col("label").cast("long").alias("label")).where("label is not null")
    members = usable.distinct()
    same = members.groupBy("label", "embedding").agg(
        F.min("vec_id").alias("node"), F.count("*").alias("copies")
    )
    nodes = work.keep(_with_orders(work.keep(same), similarity))
    placed, graph, found = nodes.withColumn("component", F.col("node")), None, None
    for turn in count(1):
        whole = F.col("orders") * turn >= F.col("cells")
        sampled = placed.where(~whole)
        complete = sampled.isEmpty()
        links = _all_pairs(placed.where(whole))
        if not complete:
            links = links.union(_random_orders(sampled, turn))
            if graph is not None:
                links = links.union(graph.drop("apart")).union(_neighbours_of_neighbours(graph, placed))
        graph = work.keep(_keep_best(links, placed))
        new = graph.where(F.col("apart") & (F.col("cosine") >= similarity)).select("a", "b")
        if found is None or not new.isEmpty():
            found = components(work, new if found is None else new.union(found))
            placed = work.keep(
                nodes.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
            )
        elif complete or _audit(placed, similarity) >= RECALL:
            break
    counted = _count_links(nodes, found, similarity)
    groups_of = (
        members.join(nodes, ["label", "embedding"])
        .join(counted, "node", "left")
        .join(found, "node", "left")
        .groupBy("vec_id")
        .agg(
            F.sum(F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.min(F.coalesce("component", "node")).alias("component_id"),
        )
    )
    component = F.coalesce("component_id", "vec_id")
    return (
        vectors.select(F.col("vec_id").cast("long"))
        .join(groups_of, "vec_id", "left")
        .select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            component.alias("component_id"),
            (F.col("vec_id") == component).alias("kept"),
        )
    )


def duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings with the same label that nearly point the same way."""
    return group_vectors(read(spark, tables_dir, "embeddings"))
