"""Queries without an exact SQL answer: model, approximations and streams.

Each is checked against the laws its result must satisfy, or against an exact
brute-force computation of the same thing.
"""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

import pytest
from pyspark.sql import functions as F
from polarity.plans import  training, write_back
from polarity.plans.reference_sql import render

from compare import duckdb_for


def test_train_and_evaluate(spark, tables_small):
    row = training.train_sentiment_model(spark, tables_small).first()
    assert row["vocab_size"] == min(5000, training.term_document_stats(spark, tables_small).count())
    assert 0 <= row["accuracy"] <= 1 and 0 <= row["weighted_f1"] <= 1
    valid = training.encode_labels(spark, tables_small)
    majority = valid.groupBy("target").count().agg(F.max("count")).first()[0] / valid.count()
    assert row["accuracy"] > majority
    assert row["labels"] == [r["label"] for r in training.label_index(spark, tables_small).orderBy("label_idx").collect()]
    saved = training.evaluate_saved_model(spark, tables_small).first()
    assert saved["accuracy"] == pytest.approx(row["accuracy"])
    assert saved["weighted_f1"] == pytest.approx(row["weighted_f1"])
    assert saved["n_valid"] == row["n_valid"] == valid.count()


def test_metric_queries_agree(spark, tables_small):
    acc = training.eval_accuracy(spark, tables_small).first()
    f1 = training.eval_weighted_f1(spark, tables_small).first()
    report = {r["row_label"]: r for r in training.classification_report(spark, tables_small).collect()}
    conf = training.confusion_matrix(spark, tables_small).collect()
    assert sum(r["n_rows"] for r in conf) == acc["n"] == f1["n"]
    assert sum(r["n_rows"] for r in conf if r["true_label"] == r["predicted_label"]) == acc["n_correct"]
    assert report["weighted avg"]["f1"] == pytest.approx(f1["weighted_f1"])
    assert report["accuracy"]["f1"] == pytest.approx(acc["accuracy"])
    by_entity = training.accuracy_by_entity(spark, tables_small).collect()
    assert sum(r["n"] for r in by_entity) == acc["n"]
    assert sum(r["n_correct"] for r in by_entity) == acc["n_correct"]
    wrong = training.misclassified_examples(spark, tables_small).count()
    assert wrong == acc["n"] - acc["n_correct"]


def test_predictions_and_round_trip(spark, tables_small):
    preds = training.predict_sentiment(spark, tables_small).collect()
    assert len(preds) == training.prepared_split(spark, tables_small, "valid").count()
    by_text = {}
    for r in preds:
        assert sum(r["probabilities"]) == pytest.approx(1.0, abs=1e-9)
        assert r["score"] == max(r["probabilities"])
        by_text.setdefault(r["cleaned_text"], set()).add((r["predicted_label"], r["score"]))
    assert all(len(v) == 1 for v in by_text.values())
    assert all(r["same"] for r in training.model_roundtrip(spark, tables_small).collect())
    summary = training.hold_out_sentiment_summary(spark, tables_small).collect()
    assert sum(r["n_messages"] for r in summary) == len(preds)


def test_classifier_fit_has_every_term(spark, tables_tiny):
    coefs = training.classifier_fit(spark, tables_tiny)
    vocab = training.vocabulary_topk(spark, tables_tiny).count()
    per_label = coefs.groupBy("label").agg(F.count("term").alias("n"), F.countDistinct("intercept").alias("b"))
    assert all(r["n"] == vocab and r["b"] == 1 for r in per_label.collect())


def test_approx_term_topk_bounds(spark, tables_small):
    docs = training.training_docs(spark, tables_small).select("filtered").collect()
    truth = Counter(t for r in docs for t in r["filtered"])
    total = sum(truth.values())
    got = {r["term"]: r["est_count"] for r in training.approx_term_topk(spark, tables_small).collect()}
    assert len(got) <= 1000
    for term, count in truth.items():
        if count > total / 1000:
            assert term in got
    for term, est in got.items():
        assert truth[term] <= est <= truth[term] + total / 1000


def test_score_quantiles_rank_error(spark, tables_small):
    con = duckdb_for(tables_small)
    sql = render("SELECT canonical, list(score) FROM {{valid_results}} GROUP BY canonical")
    exact = {r[0]: sorted(r[1]) for r in con.sql(sql).fetchall()}
    for r in write_back.score_quantiles_approx(spark, tables_small).collect():
        scores = exact[r["sentiment"]]
        n = len(scores)
        assert r["n_results"] == n
        for q, name in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.95, "p95")]:
            ranks = [i + 1 for i, s in enumerate(scores) if s == r[name]]
            assert any(abs(rank - q * n) <= 0.01 * n + 1 for rank in ranks), (r["sentiment"], name)


def test_distinct_ids_estimate(spark, tables_small):
    con = duckdb_for(tables_small)
    sql = render(
        "SELECT CAST(published_at AS DATE), count(*), count(DISTINCT id) FROM {{valid_results}} GROUP BY 1"
    )
    exact = {r[0]: (r[1], r[2]) for r in con.sql(sql).fetchall()}
    for r in write_back.distinct_scored_ids_approx(spark, tables_small).collect():
        n, ids = exact[r["day"]]
        assert r["n_results"] == n
        assert abs(r["approx_ids"] - ids) <= max(1, 0.05 * ids)


def test_score_calibration_bands(spark, tables_small):
    bands = training.score_calibration(spark, tables_small).collect()
    n = training.eval_accuracy(spark, tables_small).first()
    assert sum(r["n_rows"] for r in bands) == n["n"]
    assert sum(r["n_correct"] for r in bands) == n["n_correct"]
    for r in bands:
        assert r["band_start"] <= r["avg_score"] <= r["band_end"]
        assert 0 <= r["accuracy"] <= 1


def test_retrain_comparison(spark, tables_tiny):
    rows = {r["setting"]: r for r in training.retrain_comparison(spark, tables_tiny).collect()}
    assert set(rows) == {"default", "vocabulary_1000", "l2_0.1"}
    default = training.train_sentiment_model(spark, tables_tiny).first()
    assert rows["default"]["accuracy"] == pytest.approx(default["accuracy"])
    assert rows["vocabulary_1000"]["vocab_size"] <= 1000
    assert len({r["n_valid"] for r in rows.values()}) == 1
