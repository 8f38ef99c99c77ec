"""Vocabulary, document frequencies, IDF and sparse feature rows.

Corpus-wide statistics are one exploded aggregation with map-side partial
aggregation: a term held by a third of all documents still sends only one
partial row per map task into the shuffle. Only model-sized results (at most
``vocab_size`` terms) ever reach the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polarity.operators.corpus import explode_tokens
from polarity.operators.once import computed_once

DEFAULT_MIN_DF = 5
DEFAULT_VOCAB_SIZE = 5000


class EmptyVocabularyError(ValueError):
    """No term reaches the minimum document frequency."""


def document_terms(docs: DataFrame, doc_cols: list[str], tokens_col: str = "filtered") -> DataFrame:
    """One row per document and distinct term: ``*doc_cols, term, count``.

    ``doc_cols`` identify a document. The shuffle is keyed on the document, and
    map-side partial aggregation already collapses each document's repeats.
    """
    return (
        explode_tokens(docs, doc_cols, tokens_col)
        .groupBy(*doc_cols, "term")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def term_stats(docs: DataFrame, tokens_col: str = "filtered", min_df: int = DEFAULT_MIN_DF) -> DataFrame:
    """Per term: ``total_count`` occurrences and ``doc_count`` documents holding
    it, for terms in at least ``min_df`` documents. Every row is a document,
    repeats included; ``''`` is a term like any other.

    Each document emits one (term, 1, 0) row per token and one (term, 0, 1) row
    per distinct token, so both counts come from a single aggregation by term
    with no document key and one shuffle.
    """
    marks = F.concat(
        F.transform(tokens_col, lambda t: F.struct(t.alias("term"), F.lit(1).alias("occ"), F.lit(0).alias("doc"))),
        F.transform(
            F.array_distinct(tokens_col),
            lambda t: F.struct(t.alias("term"), F.lit(0).alias("occ"), F.lit(1).alias("doc")),
        ),
    )
    return (
        explode_tokens(docs, [], marks, "m")
        .groupBy(F.col("m.term").alias("term"))
        .agg(F.sum("m.occ").cast("bigint").alias("total_count"), F.sum("m.doc").cast("bigint").alias("doc_count"))
        .filter(F.col("doc_count") >= F.lit(min_df))
    )


def top_vocabulary(stats: DataFrame, vocab_size: int = DEFAULT_VOCAB_SIZE) -> DataFrame:
    """The ``vocab_size`` terms with most occurrences (not documents); ties at the
    cut-off go to the smaller term, so the choice is deterministic. The row order
    is the feature index order."""
    return stats.orderBy(F.desc("total_count"), F.asc("term")).limit(vocab_size)


def idf_value(n_docs: int, doc_count: int) -> float:
    """Inverse document frequency ``ln((N + 1) / (df + 1))`` (natural log)."""
    return math.log((n_docs + 1.0) / (doc_count + 1.0))


@dataclass(frozen=True)
class Vocabulary:
    """A fitted vocabulary: terms in feature order, their counts and IDF."""

    terms: list[str]
    total_counts: list[int]
    doc_counts: list[int]
    n_docs: int

    @property
    def idf(self) -> list[float]:
        return [idf_value(self.n_docs, d) for d in self.doc_counts]

    def to_frame(self, spark) -> DataFrame:
        rows = list(zip(self.terms, self.total_counts, self.doc_counts, self.idf))
        return spark.createDataFrame(
            rows, "term string, total_count bigint, doc_count bigint, idf double"
        )


def fit_vocabulary(
    docs: DataFrame,
    n_docs: int,
    tokens_col: str = "filtered",
    vocab_size: int = DEFAULT_VOCAB_SIZE,
    min_df: int = DEFAULT_MIN_DF,
) -> Vocabulary:
    """Choose the vocabulary of ``docs``; fails instead of returning an empty one."""
    rows = top_vocabulary(term_stats(docs, tokens_col, min_df), vocab_size).collect()
    if not rows:
        raise EmptyVocabularyError(f"no term occurs in at least {min_df} documents")
    return Vocabulary(
        terms=[r["term"] for r in rows],
        total_counts=[int(r["total_count"]) for r in rows],
        doc_counts=[int(r["doc_count"]) for r in rows],
        n_docs=int(n_docs),
    )


def term_rows(docs: DataFrame, doc_cols: list[str], tokens_col: str = "filtered") -> DataFrame:
    """``*doc_cols, term, count`` for each distinct term of each row; a row without terms
    gives one with both null.

    Terms are counted within their row, as runs of equal terms in the sorted token array, so
    nothing is shuffled and no document is hashed or copied once per token.
    """
    terms = computed_once(docs.select(*doc_cols, tokens_col), "_terms", F.sort_array(tokens_col))
    places = F.when(F.size("_terms") > 0, F.sequence(F.lit(0), F.size("_terms") - 1))
    new = F.filter(places, lambda at: ~F.get("_terms", at).eqNullSafe(F.get("_terms", at - 1)))
    starts = computed_once(terms, "_starts", new)
    runs = F.transform(
        "_starts",
        lambda start, number: F.struct(
            F.get("_terms", start).alias("term"),
            (F.coalesce(F.get("_starts", number + 1), F.size("_terms")) - start).cast("bigint").alias("count"),
        ),
    )
    return starts.select(*doc_cols, F.explode_outer(runs).alias("_run")).select(*doc_cols, "_run.term", "_run.count")


def term_frequency_rows(
    docs: DataFrame, vocabulary: DataFrame, doc_cols: list[str], tokens_col: str = "filtered"
) -> DataFrame:
    """Sparse ``*doc_cols, term, count`` rows over the vocabulary; unknown terms
    are ignored; ``docs`` holds one row per document. ``vocabulary`` holds at most
    ``vocab_size`` rows, so it is broadcast."""
    counts = term_rows(docs, doc_cols, tokens_col)
    return counts.join(F.broadcast(vocabulary.select("term")), "term", "left_semi").select(*doc_cols, "term", "count")
