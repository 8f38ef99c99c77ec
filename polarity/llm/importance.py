"""Quality selection by importance resampling.

Two generative models over hashed word n-grams are counted: one of target text,
which people marked as good, and one of all raw text. A document's importance is the
ratio of its probabilities under both. Adding Gumbel noise to the logarithm and
taking the largest values samples documents without replacement in proportion to
their importance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polarity.llm.samples import per_label
from polarity.llm.words import distinct_words, hashes, mix, sums
from polarity.llm.workspace import Workspace, read, slices

#: Hash buckets of the n-grams, and labelled documents that the target model counts.
BUCKETS, TARGET_DOCUMENTS = 65_536, 20_000
#: Occurrences that each bucket is given of what the raw model expects.
PRIOR = 50
#: Longer texts are weighed as if they had this many n-grams, or length would decide.
WEIGHED_NGRAMS = 100
#: Documents with a log weight from here on are taken as text that the target could hold.
PLAUSIBLE = -5.0

_REPEAT = np.uint64(1)


def ngram_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every word and word pair, and the bounds of each text in them.

    A word that repeats the one before is written as a repeat mark, so stuttering text
    has n-grams of its own whatever the word.
    """
    distinct, places, bounds = distinct_words(texts)
    words = hashes(distinct)[places] if len(places) else np.zeros(0, np.uint64)
    pairs = np.zeros_like(words)
    if len(words):
        starts = np.zeros(len(words), bool)
        starts[bounds[:-1][bounds[:-1] < len(words)]] = True
        before = np.concatenate([[np.uint64(0)], words[:-1]])
        before[starts] = 0
        own = np.where(before == words, _REPEAT, words)
        pairs = mix(before * np.uint64(3) + own)
        pairs[own == _REPEAT] = _REPEAT
        words = own
    both = np.stack([mix(words), mix(pairs + np.uint64(7))], 1).ravel() % np.uint64(BUCKETS)
    return both.astype(np.int64), 2 * bounds


def count_ngrams(texts: DataFrame) -> np.ndarray:
    """How often each bucket occurs in the whole column ``text``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in slices(batches):
            total += np.bincount(ngram_buckets(batch.column(0))[0], minlength=BUCKETS)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["bucket", "n"])

    counted = texts.select(F.col("text").cast("string")).mapInArrow(count, "bucket long, n long")
    total = np.zeros(BUCKETS)
    for row in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # BUCKETS at most
        total[row.bucket] = row.n
    return total


def log_ratios(target: np.ndarray, raw: np.ndarray) -> np.ndarray:
    """Per bucket, log p(bucket | target) - log p(bucket | raw).

    The target model is smoothed towards the raw one by ``PRIOR`` n-grams a bucket. With few
    labelled documents, buckets then say little instead of speaking against unseen text.
    """
    expected = raw * target.sum() / max(1, raw.sum())
    return np.log((target + PRIOR) / (expected + PRIOR))


def importance(docs: DataFrame, ratios: np.ndarray, seed: int = 0) -> DataFrame:
    """``doc_id``, ``log_weight`` and ``sampling_key`` (with Gumbel noise) of each document."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            buckets, bounds = ngram_buckets(batch.column(2))
            weights = sums(ratios[buckets], bounds)
            weights /= np.maximum(1, np.diff(bounds) / WEIGHED_NGRAMS)
            noise = batch.column(1).to_numpy().astype(np.uint64) >> np.uint64(12)
            uniform = (noise + 0.5) / 2.0**52
            keys = weights - np.log(-np.log(uniform))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(weights), pa.array(keys)],
                ["doc_id", "log_weight", "sampling_key"],
            )

    return docs.select(
        F.col("doc_id").cast("long"),
        F.xxhash64(F.lit(seed), "doc_id").alias("noise"),
        F.col("text").cast("string"),
    ).mapInArrow(weigh, "doc_id long, log_weight double, sampling_key double")


def kth_largest(scores: DataFrame, column: str, k: int, few: int = 10_000) -> float:
    """The exact k-th largest value of a finite column, by counting ever narrower bins
    until the one that holds it has at most ``few`` rows or a single value."""
    value = F.col(column)
    low, high = scores.agg(F.min(value), F.max(value)).first()
    while True:
        inside = scores.where(value.between(low, high))
        width = (high - low) / 1000
        if width <= 0 or low + width == low:
            return low
        number = F.floor((value - low) / width).alias("bin")
        bins = inside.groupBy(number).agg(
            F.count("*").alias("n"), F.min(value).alias("low"), F.max(value).alias("high")
        )
        for row in sorted(bins.collect(), reverse=True):  # about a thousand
            if k <= row.n:
                break
            k -= row.n
        low, high = row.low, row.high
        if row.n <= few:
            rows = scores.where(value.between(low, high)).select(column).collect()
            return sorted((row[0] for row in rows), reverse=True)[k - 1]


def resample(
    docs: DataFrame, target: DataFrame, k: int | None = None, seed: int = 0
) -> DataFrame:
    """Sample ``k`` documents of ``docs`` (doc_id, text) by how much they resemble ``target``
    (text), without replacement. By default ``k`` is the number of documents whose log
    weight is at least ``PLAUSIBLE``.

    Returns ``doc_id``, ``log_weight``, ``sampling_key`` and ``selected`` for every
    document. Null and empty texts have the log weight 0. Repeated rows get equal keys and
    are selected together, as are all rows that tie with the k-th one. The same seed gives
    the same sample. Other columns are ignored, and no documents give no rows.
    """
    ratios = log_ratios(count_ngrams(target.select("text")), count_ngrams(docs.select("text")))
    scores = Workspace(docs.sparkSession, "importance").keep(importance(docs, ratios, seed))
    if k is None:
        k = scores.where(F.col("log_weight") >= PLAUSIBLE).count()
    least = kth_largest(scores, "sampling_key", k) if 0 < k < scores.count() else None
    selected = F.lit(k > 0) if least is None else F.col("sampling_key") >= least
    return scores.withColumn("selected", selected)


def good_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Texts of up to ``TARGET_DOCUMENTS`` documents that people marked as good."""
    labels = read(spark, tables_dir, "labels").where("quality = 1 and doc_id is not null")
    return per_label(
        read(spark, tables_dir, "documents"),
        labels.select("doc_id", F.lit("good").alias("label")),
        TARGET_DOCUMENTS,
    )


def quality_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents an importance sample towards well-rated text selects."""
    return resample(read(spark, tables_dir, "documents"), good_examples(spark, tables_dir))
