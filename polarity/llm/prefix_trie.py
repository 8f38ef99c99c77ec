"""The trie of all conversation openings, with subtree totals.

A node stands for one distinct sequence of first turns. The trie is never held as a whole.
Every prefix of every conversation gets a digest; subtree totals are summed in shards, each a
flat table whose slots a minimal perfect hash of the digests assigns, and the shards' totals
are added up. This works for any division into shards, so neither a very common opening nor a
very long conversation has to fit in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from polarity.llm.words import mix
from polarity.llm.workspace import Workspace

#: Turns of a conversation that are summed in one piece, and rows of a shard.
PIECE, SHARD_ROWS = 1000, 250_000
#: Conversation ids that are joined to one text before hashing.
IDS = 10_000

#: Both halves of a digest are polynomials of the turns modulo 2**64, in these odd numbers.
_BASE = np.array([0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93], np.uint64)
_INVERSE = np.array([pow(int(base), -1, 1 << 64) for base in _BASE], np.uint64)

RESULT = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]

_TURN = "conv_id long, depth long, turn_a long, turn_b long, chars long, node_a long, node_b long"


def _halves(batch: pa.RecordBatch, name: str) -> np.ndarray:
    """The columns ``name``_a and ``name``_b as rows of two unsigned numbers."""
    columns = [batch.column(f"{name}_{half}").to_numpy() for half in "ab"]
    return np.stack(columns, 1).astype(np.int64).view(np.uint64)


def _columns(digests: np.ndarray) -> list[pa.Array]:
    signed = np.ascontiguousarray(digests).view(np.int64)
    return [pa.array(signed[:, 0]), pa.array(signed[:, 1])]


def digest_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``place`` (to order by), ``turn_a``, ``turn_b`` (a digest of role and text)
    and ``chars`` (code points of the text) of every row of ``conversations`` (conv_id, turn,
    role, text).

    A null role or text counts as empty, a null turn comes first, and turns with equal numbers
    follow their role and text. Rows without a conversation id are left out, repeated rows are
    turns of their own, and other columns are ignored.
    """
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text"))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(" "), role, text))
    return conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.struct(F.col("turn").alias("turn"), role.alias("role"), F.left(text, F.lit(64)).alias("text")).alias("place"),
        F.conv(F.substring(digest, 1, 15), 16, 10).cast("long").alias("turn_a"),
        F.conv(F.substring(digest, 17, 15), 16, 10).cast("long").alias("turn_b"),
        F.length(text).cast("long").alias("chars"),
    )


def follow(work: Workspace, turns: DataFrame) -> DataFrame:
    """Number the turns of each conversation from 1 (``depth``) by ``place``, and digest the
    sequence up to each turn (``node_a``, ``node_b``) and to the one before it (``above_a``,
    ``above_b``).

    Turns are sorted over all tasks, so a long conversation may span many of them. Each task
    starts from nothing; what the tasks before it hold of its first conversation is added
    afterwards, from one row a task.
    """

    def within_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        last, depth, node = None, 0, np.zeros(2, np.uint64)
        for batch in batches:
            if not batch.num_rows:
                continue
            convs, turn = batch.column("conv_id").to_numpy(), _halves(batch, "turn")
            new = np.append(True, np.diff(convs) != 0)
            start = np.flatnonzero(new)[np.cumsum(new) - 1]
            place = np.arange(1, len(convs) + 1) - start
            power = place[:, None].astype(np.uint64)
            terms = turn * _INVERSE**power
            total = np.cumsum(terms, 0, dtype=np.uint64)
            nodes = (total - (total - terms)[start]) * _BASE**power
            if convs[0] == last:
                on = start == 0
                nodes[on] += node * _BASE ** power[on]
                place[on] += depth
            last, depth, node = convs[-1], place[-1], nodes[-1]
            columns = [pa.array(convs), pa.array(place), *(batch.column(at) for at in (1, 2, 3)), *_columns(nodes)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(np.full(len(convs), part))], names)

    names = [*(column.split()[0] for column in _TURN.split(", ")), "part"]
    order = ["conv_id", "place", "turn_a", "turn_b"]
    ordered = turns.repartitionByRange(*order).sortWithinPartitions(*order)
    local = work.keep(
        ordered.select("conv_id", "turn_a", "turn_b", "chars").mapInArrow(within_task, f"{_TURN}, part long")
    )

    ends = local.groupBy("part").agg(
        F.min("conv_id").alias("first"),
        F.max(F.struct("conv_id", "depth", "node_a", "node_b")).alias("last"),
    )
    parts, before = [], []
    last, depth, node = None, 0, np.zeros(2, np.uint64)
    for end in ends.orderBy("part").collect():
        own = np.array([end.last.node_a, end.last.node_b], np.int64).view(np.uint64)
        goes_on = end.first == last
        if goes_on:
            parts.append(end.part)
            before.append((last, depth, *node.view(np.int64).tolist()))
        if goes_on and end.last.conv_id == last:
            node = own + node * _BASE ** np.uint64(end.last.depth)
            depth += end.last.depth
        else:
            last, depth, node = end.last.conv_id, end.last.depth, own
    parts_before = np.array([*parts, -1], np.int64)
    convs_before, depths_before, *nodes_before = np.array([*before, (0, 0, 0, 0)], np.int64).T
    nodes_before = np.stack(nodes_before, 1).view(np.uint64)

    def over_tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place, nodes, turn = batch.column("depth").to_numpy().copy(), _halves(batch, "node"), _halves(batch, "turn")
            part = batch.column("part").to_numpy()
            at = np.searchsorted(parts_before[:-1], part)
            on = (parts_before[at] == part) & (convs_before[at] == batch.column("conv_id").to_numpy())
            nodes[on] += nodes_before[at[on]] * _BASE ** place[on, None].astype(np.uint64)
            place[on] += depths_before[at[on]]
            above = (nodes - turn) * _INVERSE
            columns = [batch.column(0), pa.array(place), *(batch.column(at) for at in (2, 3, 4))]
            yield pa.RecordBatch.from_arrays([*columns, *_columns(nodes), *_columns(above)], outer)

    outer = [*names[:-1], "above_a", "above_b"]
    return local.mapInArrow(over_tasks, f"{_TURN}, above_a long, above_b long")


class SlotTable:
    """A minimal perfect hash: ``n`` different digests get the slots 0 to n - 1.

    Digests are hashed to twice as many places as there are of them. Those alone in their
    place are numbered, the others are hashed again on the next level. Every slot keeps its
    digest, which tells other digests from the own ones.
    """

    def __init__(self, digests: np.ndarray):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        self.digests = np.zeros_like(digests)
        left, taken = digests, 0
        while len(left):
            place = self._place(left, len(self.levels), 2 * len(left))
            alone = np.bincount(place, minlength=2 * len(left)) == 1
            self.levels.append((alone, np.cumsum(alone) - 1 + taken))
            taken += int(alone.sum())
            left = left[~alone[place]]
        self.digests[self._candidates(digests)] = digests

    @staticmethod
    def _place(digests: np.ndarray, level: int, places: int) -> np.ndarray:
        value = mix(digests[:, 0] + np.uint64(level)) ^ digests[:, 1]
        return (mix(value + np.uint64(level)) % np.uint64(places)).astype(np.int64)

    def _candidates(self, digests: np.ndarray) -> np.ndarray:
        slots, left = np.zeros(len(digests), np.int64), np.arange(len(digests))
        for level, (alone, numbers) in enumerate(self.levels):
            place = self._place(digests[left], level, len(alone))
            hit = alone[place]
            slots[left[hit]] = numbers[place[hit]]
            left = left[~hit]
        return slots

    def slots(self, digests: np.ndarray) -> np.ndarray:
        """The slot of each digest, -1 for those that have none."""
        slots = self._candidates(digests)
        return np.where((self.digests[slots] == digests).all(1), slots, -1)


def _shard_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Subtree totals of the nodes in one shard, from its paths (depth, node, above, leaves,
    saved)."""
    held = [batch for batch in batches if batch.num_rows]
    if not held:
        return
    rows = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
    nodes, own = _halves(rows, "node"), [rows.column(name).to_numpy() for name in ("leaves", "saved")]
    distinct, first = np.unique(nodes, axis=0, return_index=True)
    table = SlotTable(distinct)
    slots, first = table.slots(nodes), first[np.argsort(table.slots(distinct))]
    totals = np.zeros((len(distinct), 2), np.int64)
    np.add.at(totals, slots, np.stack(own, 1))
    above = table.slots(_halves(rows, "above")[first])
    depth = rows.column("depth").to_numpy()[first]
    above[depth % PIECE == 0] = -1  # earlier pieces get their share by ``_carried``
    order = np.argsort(-depth, kind="stable")
    for level in np.split(order, np.flatnonzero(np.diff(depth[order])) + 1):
        level = level[above[level] >= 0]
        np.add.at(totals, above[level], totals[level])
    yield pa.RecordBatch.from_arrays(
        [*_columns(table.digests), pa.array(totals[:, 0]), pa.array(totals[:, 1])],
        ["node_a", "node_b", "n_leaves", "saved_tokens"],
    )


def _carried(paths: DataFrame, own: DataFrame) -> DataFrame:
    """What the later pieces of a conversation add to the end of each earlier one."""
    piece = F.floor(F.col("depth") / PIECE)
    ends = paths.where(F.col("depth") % PIECE == PIECE - 1).select("conv_id", piece.alias("piece"))
    long = own.join(ends.select("conv_id").distinct(), "conv_id", "semi")
    pieces = (
        long.select("conv_id", piece.alias("piece"), "leaves", "saved", F.lit(False).alias("whole"))
        .union(ends.select("*", F.lit(0), F.lit(0), F.lit(True)))
        .groupBy("conv_id", "piece")
        .agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"), F.max("whole").alias("whole"))
    )
    later = Window.partitionBy("conv_id").orderBy(F.desc("piece")).rowsBetween(Window.unboundedPreceding, -1)
    return (
        pieces.select(
            "conv_id",
            ((F.col("piece") + 1) * PIECE - 1).alias("depth"),
            F.sum("leaves").over(later).alias("leaves"),
            F.sum("saved").over(later).alias("saved"),
            "whole",
        )
        .where("whole and leaves is not null")
        .drop("whole")
    )


def _id_hashes(paths: DataFrame) -> DataFrame:
    """``ends_sha256`` of the nodes at which conversations end: of their ids, ascending and
    joined by commas."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, hashlib.sha256()
        for batch in batches:
            done = []
            for a, b, ids in zip(*(batch.column(at).to_pylist() for at in range(3)), strict=True):
                if node == (a, b):
                    state.update(b",")
                else:
                    if node:
                        done.append((*node, state.hexdigest()))
                    node, state = (a, b), hashlib.sha256()
                state.update(ids.encode())
            yield pa.RecordBatch.from_pylist([dict(zip(names, row, strict=True)) for row in done], schema)
        if node:
            yield pa.RecordBatch.from_pylist([dict(zip(names, (*node, state.hexdigest()), strict=True))], schema)

    names = ["node_a", "node_b", "ends_sha256"]
    schema = pa.schema(zip(names, [pa.int64(), pa.int64(), pa.string()], strict=True))
    ends = paths.groupBy("conv_id").agg(F.max(F.struct("depth", "node_a", "node_b")).alias("end"))
    runs = ends.groupBy("end.node_a", "end.node_b", F.floor(F.col("conv_id") / IDS).alias("run")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")
    )
    dealt = runs.repartition("node_a", "node_b").sortWithinPartitions("node_a", "node_b", "run")
    return dealt.select("node_a", "node_b", "ids").mapInArrow(hashed, "node_a long, node_b long, ends_sha256 string")


def trie_nodes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every node of the trie of ``turns`` (the columns of ``digest_turns``).

    ``conversations`` (conv_id) may name conversations that have no turns; they end at the
    root. Per node: ``conv_id``, the smallest id among its members, which together with
    ``depth`` names the node; ``parent_conv_id``, its parent's; ``n_convs``, members;
    ``n_children``; and, over its subtree, ``n_leaves`` and ``saved_tokens``: the characters
    that need not be processed again if all members share their common turns.
    ``ends_sha256`` hashes the ids of the conversations that end here. Without any
    conversation there is no node.
    """
    work = Workspace(turns.sparkSession, "trie")
    below_root = follow(work, turns)
    ids = below_root.where("depth = 1").select("conv_id")
    if conversations is not None:
        named = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long"))
        ids = ids.union(named).distinct()
    paths = work.keep(ids.select("*", *(F.lit(0).cast("long").alias(c) for c in below_root.columns[1:])).union(below_root))

    same = F.lit(True)
    for column in ("depth", "turn_a", "turn_b"):
        same &= F.min(column) == F.max(column)
    found = work.keep(
        paths.groupBy("node_a", "node_b").agg(
            F.min("conv_id").alias("conv_id"),
            F.when(same, F.min("depth"))
            .otherwise(F.raise_error(F.lit("two different openings have the same digest")))
            .alias("depth"),
            F.min("above_a").alias("above_a"),
            F.min("above_b").alias("above_b"),
            F.min("chars").alias("chars"),
            F.count("*").alias("n_convs"),
        )
    )
    children = found.where("depth > 0").groupBy("above_a", "above_b").agg(F.count("*").alias("n_children"))
    parents = found.select(
        F.col("node_a").alias("above_a"), F.col("node_b").alias("above_b"), F.col("conv_id").alias("parent_conv_id")
    )
    nodes = work.keep(
        found.join(parents, ["above_a", "above_b"], "left")
        .withColumn("parent_conv_id", F.when(F.col("depth") > 0, F.col("parent_conv_id")))
        .drop("above_a", "above_b")
        .join(children.toDF("node_a", "node_b", "n_children"), ["node_a", "node_b"], "left")
        .withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("long")))
    )

    # A node's own share is added on the path of its smallest member only.
    own = nodes.select(
        "conv_id",
        "depth",
        (F.col("n_children") == 0).cast("long").alias("leaves"),
        ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"),
    )
    shares = own.union(_carried(paths, own)).groupBy("conv_id", "depth")
    shares = shares.agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
    zero = F.lit(0).cast("long")
    weighed = (
        paths.join(shares, ["conv_id", "depth"], "left")
        .withColumns({name: F.coalesce(name, zero) for name in ("leaves", "saved")})
        .withColumn("piece", F.floor(F.col("depth") / PIECE))
        .drop("turn_a", "turn_b", "chars")
    )
    shards = -(-paths.count() // SHARD_ROWS) or 1
    totals = (
        weighed.repartition(shards, "conv_id", "piece")
        .drop("conv_id", "piece")
        .mapInArrow(_shard_totals, "node_a long, node_b long, n_leaves long, saved_tokens long")
        .groupBy("node_a", "node_b")
        .agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
    )
    nothing = hashlib.sha256().hexdigest()
    return (
        nodes.join(totals, ["node_a", "node_b"])
        .join(_id_hashes(paths), ["node_a", "node_b"], "left")
        .withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(nothing)))
        .select(*RESULT)
    )


def conversation_trie(conversations: DataFrame) -> DataFrame:
    """The trie of ``conversations`` (conv_id, turn, role, text); see ``digest_turns`` and
    ``trie_nodes``."""
    return trie_nodes(digest_turns(conversations))
