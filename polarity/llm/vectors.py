"""Embedding vectors as matrices, and random hyperplane codes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CODE_BITS = 64


def usable(embedding: str) -> Column:
    """Whether a vector has a direction: only finite components, not all zero."""
    return F.coalesce(
        F.forall(embedding, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
        & F.exists(embedding, lambda x: x != 0),
        F.lit(False),
    )


def one_per_id(vectors: DataFrame, *columns: str) -> DataFrame:
    """``vec_id``, ``embedding`` and ``columns`` of the usable vectors with an id."""
    return vectors.where(usable("embedding") & F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long"), "embedding", *columns
    )


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """One row of doubles for each vector; all must be equally long."""
    chunks = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    values = [np.asarray(chunk.flatten(), np.float64) for chunk in chunks]
    return np.concatenate(values).reshape(len(column), -1)


def codes(rows: np.ndarray, trees: int, seed: int) -> np.ndarray:
    """A 64-bit code for each row and tree: the sides of random hyperplanes it lies on."""
    planes = np.random.default_rng(seed).normal(size=(rows.shape[1], trees * CODE_BITS))
    bits = (rows @ planes > 0).reshape(len(rows), trees, CODE_BITS)
    return np.packbits(bits, axis=2).view(">u8")[..., 0].astype(np.uint64)
