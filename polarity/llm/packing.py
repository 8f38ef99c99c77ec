"""Packing documents into training sequences of a fixed length.

Whole documents are encoded once and cut into pieces of at most one sequence.
Only the histogram of piece lengths, which has one bin per length, reaches the
driver. There, lengths are placed longest first, each onto the shortest open
pack, as counts of packing patterns. Pieces then find their place by their rank
among the pieces of equal length.
"""

from __future__ import annotations

import heapq
import zlib
from collections import Counter
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from polarity.llm.encoding import pack, text_encoder
from polarity.llm.workspace import Workspace, read, slices, tokenizer_file

SEQUENCE_LENGTH = 1024

_PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
    "task long, task_rank long"
)


def shortest_pack_first(
    histogram: Mapping[int, int], capacity: int
) -> list[tuple[int, tuple[int, ...]]]:
    """Packing patterns for ``histogram`` (length to count) as (count, lengths).

    Lengths go longest first onto the packs with the most room left, all packs of
    one pattern at once. New packs open only when not even those have room.
    """
    packs: list[tuple[int, int, int, tuple[int, ...]]] = []  # -room, age, count, lengths
    age = 0

    def put(room: int, count: int, lengths: tuple[int, ...]) -> None:
        nonlocal age
        if count:
            age += 1
            heapq.heappush(packs, (-room, age, count, lengths))

    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left and packs and -packs[0][0] >= length:
            room, _, count, lengths = heapq.heappop(packs)
            used = min(count, left)
            put(-room, count - used, lengths)
            put(-room - length, used, (*lengths, length))
            left -= used
        each = capacity // length
        put(capacity - each * length, left // each, (length,) * each)
        put(capacity - left % each * length, int(left % each > 0), (length,) * (left % each))
    return [(count, lengths) for _, _, count, lengths in sorted(packs)]


def slots(patterns: list[tuple[int, tuple[int, ...]]]) -> list[tuple[int, int, int, int, int]]:
    """Where pieces of each length go: (length, first rank, count, first sequence, offset)."""
    found, taken, sequence = [], Counter(), 0
    for count, lengths in patterns:
        offset = 0
        for length in lengths:
            found.append((length, taken[length], count, sequence, offset))
            taken[length] += count
            offset += length
        sequence += count
    return found


def token_pieces(docs: DataFrame, ranks: bytes, end_id: int, capacity: int) -> DataFrame:
    """Pieces of at most ``capacity`` ids; each knows its task and, within the task,
    its rank among the pieces of its length."""
    end = pack([end_id])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, task, seen = text_encoder(ranks), TaskContext.get().partitionId(), Counter()
        names = [field.split()[0] for field in _PIECES.split(", ")]
        for batch in slices(batches):
            rows = []
            doc_ids, texts = batch.columns
            for doc_id, ids in zip(doc_ids.to_pylist(), encode(texts), strict=True):
                ids += end
                total = len(ids) // 4
                for start in range(0, total, capacity):
                    length = min(capacity, total - start)
                    crc = zlib.crc32(ids[4 * start : 4 * (start + length)])
                    rows.append((doc_id, start, length, crc, total, task, seen[length]))
                    seen[length] += 1
            columns = [pa.array(column, pa.int64()) for column in zip(*rows, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, names)

    columns = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return columns.mapInArrow(cut, _PIECES)


def pack_documents(
    docs: DataFrame, ranks: bytes, end_id: int = 0, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Pack every document of ``docs`` (doc_id, text) into sequences of ``capacity`` ids.

    Returns one row per piece: ``doc_id``, ``start`` (ids of the document before
    it), ``length``, ``ids_crc32``, ``doc_tokens`` (with the end id), ``sequence_id``
    and ``offset`` within the sequence. A null or empty text is one piece that holds
    just the end id. Repeated rows are packed as often as they occur, a null
    ``doc_id`` stays null, other columns are ignored, and no rows give no pieces.
    """
    spark = docs.sparkSession
    pieces = Workspace(spark, "packing").keep(token_pieces(docs, ranks, end_id, capacity))
    counts = pieces.groupBy("length", "task").agg(F.count("*").alias("pieces"))
    histogram = counts.groupBy("length").agg(F.sum("pieces").alias("pieces")).collect()
    places = slots(shortest_pack_first({row.length: row.pieces for row in histogram}, capacity))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    ranked = pieces.join(
        counts.select("length", "task", F.sum("pieces").over(earlier).alias("before")),
        ["length", "task"],
    ).withColumn("rank", F.coalesce("before", F.lit(0)) + F.col("task_rank"))
    # The number of slots depends on the capacity only, not on the number of documents.
    place = F.broadcast(
        spark.createDataFrame(
            places, "slot_length long, first_rank long, packs long, first_sequence long, offset long"
        )
    )
    ahead = F.col("rank") - F.col("first_rank")
    fits = (F.col("length") == F.col("slot_length")) & (ahead >= 0) & (ahead < F.col("packs"))
    return ranked.join(place, fits).select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        (F.col("first_sequence") + ahead).alias("sequence_id"),
        "offset",
    )


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into training sequences of 1,024 tokens."""
    return pack_documents(
        read(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken")
    )
