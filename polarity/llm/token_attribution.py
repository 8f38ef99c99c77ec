"""Token counts of the sections of a document, from one encoding of the whole.

Encoding sections on their own gives other tokens than the document has where
training sees it whole. Here each document is encoded once. The byte span of every
token is laid over the spans of the sections, and a token that crosses a border is
given out by a stated rule, so that the counts of a document always add up to its
number of tokens.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polarity.llm.encoding import parse_ranks, text_encoder
from polarity.llm.workspace import read, slices, tokenizer_file

RULES = ("first", "most", "split")


def attribute(token_ends: np.ndarray, section_ends: np.ndarray, rule: str) -> np.ndarray:
    """Tokens of each section, both given by the ends of adjoining spans from 0.

    A token that lies in several sections counts for the one with its first byte
    (``first``), for the one with most of its bytes, the earlier on a tie (``most``),
    or for each by its share of the bytes (``split``).
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    counts = np.zeros(len(section_ends))
    starts = np.concatenate([[0], token_ends[:-1]]).astype(np.int64)
    first = np.searchsorted(section_ends, starts, "right")
    last = np.searchsorted(section_ends, token_ends, "left")
    whole = first == last
    if rule == "first":
        whole[:] = True
    np.add.at(counts, first[whole], 1)
    for token in np.flatnonzero(~whole):
        start, end, own = starts[token], token_ends[token], np.arange(first[token], last[token] + 1)
        low = np.concatenate([[start], section_ends[own[:-1]]])
        shares = np.minimum(section_ends[own], end) - low
        if rule == "most":
            counts[own[np.argmax(shares)]] += 1
        else:
            counts[own] += shares / (end - start)
    return counts


@lru_cache(maxsize=2)
def _token_sizes(file: bytes) -> np.ndarray:
    ranks = parse_ranks(file)
    sizes = np.zeros(max(ranks.values()) + 1, np.int64)
    for token, rank in ranks.items():
        sizes[rank] = len(token)
    return sizes


def section_tokens(
    docs: DataFrame, ranks: bytes, separator: str = "\n", rule: str = "most"
) -> DataFrame:
    """Token counts of the sections of every document of ``docs`` (doc_id, text).

    A section ends with each ``separator``, which belongs to it. Returns ``doc_id``,
    ``section`` (from 0), ``start_char`` and ``end_char`` in the text, and ``tokens``,
    a whole number unless the rule is ``split``. A null or empty text is one empty
    section without tokens. Repeated rows are counted as often as they occur; other
    columns are ignored.
    """
    if not separator:
        raise ValueError("the separator is empty")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, sizes = text_encoder(ranks), _token_sizes(ranks)
        for batch in slices(batches):
            doc_ids, texts = batch.columns
            found: list[list[np.ndarray]] = [[], [], [], [], []]
            for at, (text, ids) in enumerate(zip(texts.to_pylist(), encode(texts), strict=True)):
                sections = [section + separator for section in (text or "").split(separator)]
                sections[-1] = sections[-1].removesuffix(separator)
                if len(sections) > 1 and not sections[-1]:
                    sections.pop()
                chars = np.cumsum([len(section) for section in sections])
                ends = np.cumsum([len(section.encode()) for section in sections])
                token_ends = np.cumsum(sizes[np.frombuffer(ids, "<u4")])
                number = len(sections)
                counts = attribute(token_ends, ends, rule)
                starts = np.concatenate([[0], chars[:-1]])
                columns = np.full(number, at), np.arange(number), starts, chars, counts
                for column, values in zip(found, columns, strict=True):
                    column.append(values)
            own, *others = (np.concatenate(values) for values in found)
            types = pa.int32(), pa.int64(), pa.int64(), pa.float64()
            columns = [pa.array(values, kind) for values, kind in zip(others, types, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [doc_ids.take(pa.array(own)), *columns],
                ["doc_id", "section", "start_char", "end_char", "tokens"],
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        count, "doc_id long, section int, start_char long, end_char long, tokens double"
    )


def line_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every line of every document, to weigh parts of pages by what they cost."""
    counted = section_tokens(
        read(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken")
    )
    return counted.withColumn("tokens", F.col("tokens").cast("long"))
