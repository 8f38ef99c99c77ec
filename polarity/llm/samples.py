"""Bounded samples of labelled documents, for fitting models on the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def remainder(doc_id: str | Column, divisor: int) -> Column:
    """``crc32(doc_id as text) mod divisor``, which splits documents into folds."""
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.crc32(column.cast("string").cast("binary")) % divisor


def per_label(docs: DataFrame, labels: DataFrame, limit: int | dict) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` of about ``limit`` documents of each label, or of all
    if it has fewer; a dictionary gives each label a limit of its own.

    ``labels`` holds (doc_id, label) without nulls. Documents are taken by the size of a
    hash of their id, so the choice depends neither on partitions nor on order, and no
    label is gathered in one task. The number taken varies like that of coin tosses, by
    about the root of ``limit``. A document with several labels gives its smallest. The
    texts of the chosen ids are fetched by a broadcast of these few.
    """
    limits = limit if isinstance(limit, dict) else {None: limit}
    most = F.lit(limits.get(None, 0))
    for label, own in limits.items():
        most = F.when(F.col("label") == label, own).otherwise(most) if label is not None else most
    labelled = labels.groupBy("doc_id").agg(F.min("label").alias("label"))
    sizes = labelled.groupBy("label").agg(F.count("*").alias("size"))
    place = F.xxhash64("doc_id") / 2.0**64 + 0.5  # even between 0 and 1
    chosen = labelled.join(sizes, "label").where(place * F.col("size") <= most).select("doc_id", "label")
    texts = docs.select("doc_id", F.coalesce(F.col("text"), F.lit("")).alias("text"))
    return texts.join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "label")
