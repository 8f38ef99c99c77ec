"""Metrics against a hand-worked example and MLlib; features against brute force."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql import functions as F

from polarity.operators import features, metrics
from polarity.operators.sketches import frequent_terms
from polarity.operators.topk import top_k_per_group


def _predictions(spark):
    # True A A A B B C, predicted A A B B A A.
    rows = list(zip("AAABBC", "AABBAA"))
    return spark.createDataFrame(rows, "target string, predicted_label string")


def test_metrics_worked_example(spark):
    conf = metrics.confusion(_predictions(spark))
    acc = metrics.accuracy_from_confusion(conf).first()
    assert (acc["n"], acc["n_correct"], acc["accuracy"]) == (6, 3, 0.5)
    per = {r["label"]: r for r in metrics.per_class(conf).collect()}
    assert per["A"]["f1"] == pytest.approx(4 / 7)
    assert per["B"]["f1"] == pytest.approx(1 / 2)
    assert per["C"]["f1"] == 0.0
    report = {r["row_label"]: r for r in metrics.classification_report(conf).collect()}
    assert report["macro avg"]["f1"] == pytest.approx(5 / 14)
    assert report["weighted avg"]["f1"] == pytest.approx(19 / 42)
    assert report["accuracy"]["support"] == 6
    assert sum(report[x]["support"] for x in "ABC") == 6
    wf1 = metrics.weighted_f1_from_confusion(conf).first()["weighted_f1"]
    assert wf1 == pytest.approx(19 / 42)


def test_metrics_equal_mllib_evaluator(spark):
    preds = _predictions(spark)
    index = {"A": 0.0, "B": 1.0, "C": 2.0}
    mapping = F.create_map(*[x for k, v in index.items() for x in (F.lit(k), F.lit(v))])
    indexed = preds.select(
        mapping[F.col("target")].alias("label"), mapping[F.col("predicted_label")].alias("prediction")
    )
    ev = MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction")
    conf = metrics.confusion(preds)
    assert metrics.accuracy_from_confusion(conf).first()["accuracy"] == pytest.approx(
        ev.setMetricName("accuracy").evaluate(indexed)
    )
    assert metrics.weighted_f1_from_confusion(conf).first()["weighted_f1"] == pytest.approx(
        ev.setMetricName("f1").evaluate(indexed)
    )


# Documents as filtered token lists; made up, with repeats and empty tokens.
DOCS = [
    ["a", "b", "a"],
    ["a"],
    ["", "b"],
    [],
    ["c", "c", "c", "a"],
    ["a", "b"],
    ["a", "b"],
    [""],
]


def test_term_stats_brute_force(spark):
    df = spark.createDataFrame([(d,) for d in DOCS], "filtered array<string>")
    got = {r["term"]: (r["total_count"], r["doc_count"]) for r in features.term_stats(df, min_df=1).collect()}
    total = Counter(t for d in DOCS for t in d)
    docs = Counter(t for d in DOCS for t in set(d))
    assert got == {t: (total[t], docs[t]) for t in total}
    only_frequent = {r["term"] for r in features.term_stats(df, min_df=3).collect()}
    assert only_frequent == {t for t in docs if docs[t] >= 3}


def test_vocabulary_ties_and_empty(spark):
    df = spark.createDataFrame([(d,) for d in DOCS], "filtered array<string>")
    vocab = features.fit_vocabulary(df, len(DOCS), vocab_size=2, min_df=1)
    # Occurrences: a 6, b 4, c 3, '' 2; ranking is by occurrences, not documents.
    assert vocab.terms == ["a", "b"]
    tied = spark.createDataFrame([(["y", "x"],)] * 5, "filtered array<string>")
    assert features.fit_vocabulary(tied, 5, vocab_size=1, min_df=1).terms == ["x"]
    # "a" occurs in five of the eight documents.
    assert vocab.idf[0] == pytest.approx(math.log((len(DOCS) + 1) / (5 + 1)))
    with pytest.raises(features.EmptyVocabularyError):
        features.fit_vocabulary(df, len(DOCS), min_df=100)


def test_vocabulary_does_not_depend_on_partitioning(spark):
    rows = [([f"t{i % 7}", f"t{i % 3}", "x"],) for i in range(200)]
    df = spark.createDataFrame(rows, "filtered array<string>")
    one = features.fit_vocabulary(df.repartition(1), 200, vocab_size=5, min_df=1).terms
    many = features.fit_vocabulary(df.repartition(7), 200, vocab_size=5, min_df=1).terms
    assert one == many


def test_idf_matches_mllib(spark):
    from pyspark.ml.feature import IDF, CountVectorizerModel

    df = spark.createDataFrame([(d,) for d in DOCS], "filtered array<string>")
    vocab = features.fit_vocabulary(df, len(DOCS), vocab_size=10, min_df=1)
    cv = CountVectorizerModel.from_vocabulary(vocab.terms, inputCol="filtered", outputCol="tf")
    idf = IDF(inputCol="tf", outputCol="w").fit(cv.transform(df))
    assert list(idf.idf.toArray()) == pytest.approx(vocab.idf)


def test_frequent_terms_bound(spark):
    # One term holds about a third of all tokens; many rare terms follow.
    docs = []
    for i in range(3000):
        docs.append((["hot", f"w{i % 50}", f"rare{i}"],))
    df = spark.createDataFrame(docs, "filtered array<string>").repartition(6)
    capacity = 20
    got = {r["term"]: r["est_count"] for r in frequent_terms(df, "filtered", capacity).collect()}
    truth = Counter(t for (d,) in docs for t in d)
    total = sum(truth.values())
    assert len(got) <= capacity
    for term, count in truth.items():
        if count > total / (capacity + 1):
            assert term in got
    for term, est in got.items():
        assert truth[term] <= est <= truth[term] + total / (capacity + 1)


def test_top_k_per_group_with_hot_group(spark):
    rows = [("hot", f"t{i}", i % 97) for i in range(3000)] + [("cold", f"t{i}", i) for i in range(5)]
    df = spark.createDataFrame(rows, "g string, term string, n long")
    top = top_k_per_group(df, ["g"], [F.desc("n"), F.asc("term")], 3, F.col("term"), buckets=8)
    got = [(r["g"], r["term"], r["rank"]) for r in top.orderBy("g", "rank").collect()]
    expected_hot = sorted(rows[:3000], key=lambda r: (-r[2], r[1]))[:3]
    assert got[:3] == [("cold", "t4", 1), ("cold", "t3", 2), ("cold", "t2", 3)]
    assert got[3:] == [("hot", r[1], i + 1) for i, r in enumerate(expected_hot)]
