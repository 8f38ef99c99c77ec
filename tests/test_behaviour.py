"""Service behaviours on literal rows: empty tokens, failing fits, archive export."""

from __future__ import annotations

import datetime as dt

import pytest

from polarity import schemas
from polarity.functions import clean_text
from polarity.operators.corpus import filtered_tokens, prepare_corpus
from polarity.operators.features import EmptyVocabularyError, fit_vocabulary
from polarity.operators.model import TrainConfig, train
from polarity.plans.ingest import to_flat_archive


def _labelled(spark, texts):
    rows = [(i, "Brand", "Positive" if i % 2 else "Negative", t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, schemas.LABELED)


def test_leading_space_makes_the_empty_token_a_term(spark):
    # Made-up texts: a mention at the start leaves a leading space after cleaning.
    texts = [f"@user{i} great phone" for i in range(6)]
    prepared = prepare_corpus(_labelled(spark, texts))
    docs = filtered_tokens(prepared)
    assert docs.first()["filtered"] == ["", "great", "phone"]
    vocab = fit_vocabulary(docs, 6, min_df=5)
    assert "" in vocab.terms


def test_training_fails_without_vocabulary(spark):
    prepared = prepare_corpus(_labelled(spark, ["alpha", "beta", "gamma", "delta"]))
    with pytest.raises(EmptyVocabularyError):
        train(prepared, TrainConfig(min_df=5))


def test_texts_that_clean_to_nothing_still_get_a_prediction(spark):
    texts = [f"good great fine {i % 3}" for i in range(20)] + [f"bad awful {i % 3}" for i in range(20)]
    model = train(prepare_corpus(_labelled(spark, texts)), TrainConfig(min_df=2))
    empty = spark.createDataFrame([("12345",), ("!!! ???",), ("",)], "text string")
    preds = model.predict(empty.withColumn("cleaned_text", clean_text("text"))).collect()
    assert len(preds) == 3
    # With no known term every row gets the same (intercept-only) prediction.
    assert len({(r["predicted_label"], r["score"]) for r in preds}) == 1


def test_flat_archive_reports_rows_without_text(spark):
    t0 = dt.datetime(2026, 1, 5)
    rows = [
        (1, ("hello", None), None, t0),
        (2, (None, "web"), ("POSITIVE", 0.9), t0),
        (3, None, None, t0),
        (4, ("", "api"), None, t0),
    ]
    archive, missing = to_flat_archive(spark.createDataFrame(rows, schemas.MESSAGE))
    got = sorted((r["id"], r["tweet_text"], r["source"]) for r in archive.collect())
    assert got == [(1, "hello", "kafka"), (4, "", "api")]
    assert sorted(r["id"] for r in missing.collect()) == [2, 3]


def test_tables_are_dealt_anew_only_on_request(spark):
    from polarity.sources.tables import READ_PARTITIONS, spread

    rows = spark.range(100).coalesce(1)
    assert spread(rows) is rows
    spark.conf.set(READ_PARTITIONS, "3")
    try:
        assert spread(rows).rdd.getNumPartitions() == 3
        assert spread(spark.range(100).repartition(16)).rdd.getNumPartitions() == 3
    finally:
        spark.conf.unset(READ_PARTITIONS)
