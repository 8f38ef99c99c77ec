"""Training, prediction, persistence and scoring on streams."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F
from polarity.functions import clean_text
from polarity.operators import model as model_module
from polarity.operators.model import SentimentModel, TrainConfig, train

POSITIVE = "great love awesome happy excellent nice fun wonderful".split()
NEGATIVE = "bad hate awful sad terrible broken slow angry".split()
FILLER = "phone game update today with the team".split()


def _corpus(spark, n, seed):
    # A made-up, learnable corpus: the label follows the sentiment words.
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        label = rnd.choice(["Positive", "Negative"])
        words = POSITIVE if label == "Positive" else NEGATIVE
        text = " ".join(rnd.choice(words) for _ in range(3)) + " " + " ".join(rnd.sample(FILLER, 3))
        rows.append((i, "Brand", label, text))
    df = spark.createDataFrame(rows, "id long, entity string, target string, text string")
    return df.withColumn("cleaned_text", clean_text("text"))


@pytest.fixture(scope="module")
def fitted(spark):
    return train(_corpus(spark, 400, 1), TrainConfig(min_df=2))


def test_large_inputs_are_dealt_over_partitions(spark, monkeypatch):
    # One file may hold all rows, so they come in one partition.
    corpus, seen = _corpus(spark, 400, 1).coalesce(1), []
    fit_vocabulary = model_module.fit_vocabulary

    def fit(docs, *args):
        seen.append((docs.columns, docs.rdd.glom().map(len).collect()))
        return fit_vocabulary(docs, *args)

    monkeypatch.setattr(model_module, "fit_vocabulary", fit)
    monkeypatch.setattr(model_module, "PARTITION_ROWS", 10)
    assert train(corpus, TrainConfig(min_df=2)).n_train == 400
    [(columns, sizes)] = seen
    assert columns == ["target", "filtered"]
    assert sum(sizes) == 400
    assert max(sizes) <= 20


def test_model_learns(spark, fitted):
    valid = _corpus(spark, 200, 2)
    preds = fitted.predict(valid)
    acc = preds.select(F.avg((F.col("target") == F.col("predicted_label")).cast("double"))).first()[0]
    majority = valid.groupBy("target").count().agg(F.max("count")).first()[0] / 200
    assert acc > majority
    assert acc > 0.9


def test_probabilities_are_softmax(spark, fitted):
    valid = _corpus(spark, 20, 3)
    scored = fitted.pipeline.transform(valid).select(
        vector_to_array("features").alias("x"), vector_to_array("probability").alias("p"), "prediction"
    )
    lr = fitted.classifier
    w = lr.coefficientMatrix.toArray()
    b = lr.interceptVector.toArray()
    for row in scored.collect():
        x = np.array(row["x"])
        if w.shape[0] == 1:
            z = w[0] @ x + b[0]
            probs = np.array([1 / (1 + np.exp(z)), 1 / (1 + np.exp(-z))])
        else:
            z = w @ x + b
            probs = np.exp(z - z.max()) / np.exp(z - z.max()).sum()
        assert row["p"] == pytest.approx(list(probs), abs=1e-9)
        assert row["prediction"] == float(np.argmax(probs))


def test_score_is_confidence_of_predicted_label(spark, fitted):
    preds = fitted.predict(_corpus(spark, 50, 4)).collect()
    k = len(fitted.labels)
    for r in preds:
        assert r["score"] == max(r["probabilities"])
        assert 1 / k - 1e-12 <= r["score"] <= 1.0
        assert sum(r["probabilities"]) == pytest.approx(1.0, abs=1e-9)


def test_round_trip(spark, fitted, tmp_path):
    path = str(tmp_path / "model")
    fitted.save(path)
    fitted.save(path)
    loaded = SentimentModel.load(path)
    assert loaded.labels == fitted.labels
    assert loaded.vocabulary == fitted.vocabulary
    valid = _corpus(spark, 50, 5)
    a = [(r["predicted_label"], r["score"]) for r in fitted.predict(valid).orderBy("id").collect()]
    b = [(r["predicted_label"], r["score"]) for r in loaded.predict(valid).orderBy("id").collect()]
    assert a == b


def test_changed_training_table_gives_a_new_model(spark, tables_tiny, tmp_path):
    from polarity.plans.training import _input_key

    rows = spark.read.parquet(f"{tables_tiny}/labeled_train.parquet")
    folder = f"file://{tmp_path}"
    rows.write.parquet(f"{folder}/labeled_train.parquet")
    before = _input_key(spark, folder)
    assert before == _input_key(spark, folder)
    rows.write.mode("append").parquet(f"{folder}/labeled_train.parquet")
    assert before != _input_key(spark, folder)
