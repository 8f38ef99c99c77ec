"""Toxicity scores from subword embeddings.

Every word is a bag of character n-grams, each with an embedding, so a misspelled or
inflected insult shares most of its vectors with known ones. Embeddings are averaged
over a passage and classified by a linear softmax; both are trained jointly. A few
words make a document toxic, however long it is, so the document has the score of its
most toxic passage.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polarity.llm.samples import per_label, remainder
from polarity.llm.words import distinct_words, mix, sums
from polarity.llm.workspace import read, slices

#: Hash buckets of the n-grams, their lengths in characters, and embedding dimensions.
BUCKETS, LENGTHS, DIMENSIONS = 1 << 18, (4, 5), 4
#: Words of a passage, and labelled documents that training reads: toxic and other ones.
PASSAGE_WORDS, TOXIC_EXAMPLES, OTHER_EXAMPLES = 16, 1500, 3000

#: Characters of a word's parts, and words that are cut into n-grams at once.
_LONGEST, _WORDS = 24, 10_000


def subwords(distinct: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every character n-gram of each word, and the word it belongs to.

    Words are handled a few at a time, since they take far more room than their n-grams.
    """
    starts = range(0, max(1, len(distinct)), _WORDS)
    parts = [_subwords(distinct[start : start + _WORDS]) for start in starts]
    rows = [(own + start).astype(np.int32) for (_, own), start in zip(parts, starts, strict=True)]
    return np.concatenate([buckets for buckets, _ in parts]), np.concatenate(rows)


def _subwords(distinct: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``subwords`` of a few words. They are closed by marks; very long ones are cut into parts
    that overlap."""
    marked = ["<" + word + ">" for word in distinct.tolist()]
    owner = np.arange(len(marked))
    long = [at for at, word in enumerate(marked) if len(word) > _LONGEST]
    step = _LONGEST - max(LENGTHS) + 1
    for at in long:
        parts = [marked[at][start : start + _LONGEST] for start in range(step, len(marked[at]), step)]
        marked += parts
        owner = np.concatenate([owner, np.full(len(parts), at)])
    width = _LONGEST + max(LENGTHS)
    codes = np.array(marked, f"U{_LONGEST}").astype(f"U{width}")
    codes = codes.view(np.uint32).reshape(len(marked), width).astype(np.uint64)
    rows, buckets = [], []
    value = np.zeros((len(marked), _LONGEST), np.uint64)
    for length in range(1, max(LENGTHS) + 1):
        value = value * np.uint64(0x9E3779B97F4A7C15) + codes[:, length - 1 : length - 1 + _LONGEST]
        if length in LENGTHS:
            own, start = np.nonzero(codes[:, length - 1 : length - 1 + _LONGEST])
            rows.append(owner[own])
            buckets.append(mix(value[own, start]) % np.uint64(BUCKETS))
    return np.concatenate(buckets).astype(np.int32), np.concatenate(rows).astype(np.int32)


def _sums(index: np.ndarray, values: np.ndarray, chosen: np.ndarray, size: int) -> np.ndarray:
    """The sum of ``values[chosen]`` for each value of ``index`` below ``size``, taken in parts
    so that nothing as long as ``index`` is made."""
    total = np.zeros(size)
    for start in range(0, len(index), 500_000):
        part = slice(start, start + 500_000)
        total += np.bincount(index[part], values[chosen[part]], size)
    return total


def passages(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word bounds of the passages of texts with the given word bounds, and each passage's
    text. A text without words has none."""
    counts = -(-np.diff(bounds) // PASSAGE_WORDS)
    owner = np.repeat(np.arange(len(counts)), counts)
    first = np.concatenate([[0], np.cumsum(counts)])[:-1]
    starts = bounds[:-1][owner] + (np.arange(len(owner)) - first[owner]) * PASSAGE_WORDS
    return np.append(starts, bounds[-1:]), owner


@dataclass
class Model:
    """``weights``: each bucket's embedding times the difference of the two class vectors."""

    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The probability that each text is toxic."""
        distinct, places, bounds = distinct_words(texts)
        best = np.full(len(texts), self.bias)
        if len(places):
            buckets, rows = subwords(distinct)
            words = np.bincount(rows, self.weights[buckets], len(distinct))
            words /= np.maximum(1, np.bincount(rows, minlength=len(distinct)))
            cuts, owner = passages(bounds)
            means = sums(words[places], cuts) / np.diff(cuts)
            best[np.unique(owner)] = -np.inf
            np.maximum.at(best, owner, means + self.bias)
        return 1 / (1 + np.exp(-np.clip(best, -50, 50)))


def fit(texts: pa.Array, toxic: np.ndarray, steps: int = 100, seed: int = 0) -> Model:
    """Train embeddings and softmax together on all ``texts`` at once.

    The first quarter of the steps learns from whole texts, the rest from each text's
    passage with the highest score. Steps follow the gradient scaled by its largest
    entry: n-grams that many toxic texts share move far, those of a single text hardly.
    They get shorter as the errors do.
    """
    random = np.random.default_rng(seed)
    embeddings = random.normal(0, 0.1, (BUCKETS, DIMENSIONS))
    classes = random.normal(0, 0.1, (2, DIMENSIONS))
    distinct, places, bounds = distinct_words(texts)
    full = np.diff(bounds) > 0
    if not full.any() or len(np.unique(toxic)) < 2:
        rate = (toxic.sum() + 1) / (len(toxic) + 2)
        return Model(np.zeros(BUCKETS), float(np.log(rate / (1 - rate))))
    (buckets, rows), number = subwords(distinct), len(distinct)
    del distinct  # the strings take more room than all else
    sizes = np.maximum(1, np.bincount(rows, minlength=number))
    cuts, owner = passages(bounds)
    toxic = toxic[full].astype(float)
    speed, bias = np.zeros_like(embeddings), 0.0
    class_squares, bias_square = np.full_like(classes, 1e-6), 1e-6
    for step in range(steps):
        difference = classes[1] - classes[0]
        words = _sums(rows, embeddings @ difference, buckets, number) / sizes
        total = np.concatenate([[0], np.cumsum(words[places])])
        if step < steps // 4:
            low, high = bounds[:-1][full], bounds[1:][full]
        else:
            order = np.lexsort(((total[cuts[1:]] - total[cuts[:-1]]) / np.diff(cuts), owner))
            best = order[np.append(np.diff(owner[order]) > 0, True)]
            low, high = cuts[best], cuts[best + 1]
        score = (total[high] - total[low]) / (high - low) + bias
        error = (1 / (1 + np.exp(-np.clip(score, -50, 50))) - toxic) / len(toxic)
        spread = np.zeros(len(places) + 1)
        np.add.at(spread, low, error / (high - low))
        np.add.at(spread, high, -error / (high - low))
        of_word = np.bincount(places, np.cumsum(spread)[:-1], number) / sizes
        of_bucket = _sums(buckets, of_word, rows, BUCKETS)
        of_classes = np.outer([-1, 1], embeddings.T @ of_bucket)
        speed = 0.8 * speed + of_bucket[:, None] * difference
        embeddings -= 20 * np.abs(error).sum() * speed / (np.abs(speed).max() + 1e-12)
        class_squares += of_classes**2
        classes -= 0.1 * of_classes / np.sqrt(class_squares)
        bias_square += error.sum() ** 2
        bias -= 0.1 * error.sum() / np.sqrt(bias_square)
    return Model(embeddings @ (classes[1] - classes[0]), float(bias))


def fit_examples(examples: DataFrame) -> Model:
    """Train on ``examples`` (doc_id, text, label 0 or 1), a bounded sample, on the driver."""
    table = examples.select("doc_id", "text", "label").toArrow().sort_by([("doc_id", "ascending"), ("text", "ascending")])
    return fit(table.column(1).combine_chunks(), table.column(2).to_numpy())


def score_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id`` and ``score``, the probability of being toxic, of every document of
    ``docs`` (doc_id, text). Null texts and those without words get the score that the
    model gives no evidence. Repeated rows stay; other columns are ignored."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            scores = pa.array(model.scores(batch.column(1)), pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column(0), scores], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        score, "doc_id long, score double"
    )


def toxicity_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A bounded sample of labelled documents outside the held-out fifth."""
    labels = read(spark, tables_dir, "labels").where(
        F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & (remainder("doc_id", 5) != 0)
    )
    return per_label(
        read(spark, tables_dir, "documents"),
        labels.select("doc_id", F.col("toxic").alias("label")),
        {1: TOXIC_EXAMPLES, 0: OTHER_EXAMPLES},
    )


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is toxic, by a model of the labelled ones."""
    model = fit_examples(toxicity_examples(spark, tables_dir))
    return score_toxicity(read(spark, tables_dir, "documents"), model).select(
        "doc_id",
        (remainder("doc_id", 5) == 0).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
