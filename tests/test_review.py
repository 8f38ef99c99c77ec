"""Cross-validated predictions, explained predictions, and events that wait for a result."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from polarity import schemas
from polarity.functions import clean_text
from polarity.operators.corpus import prepare_corpus
from polarity.operators.model import TrainConfig, train
from polarity.plans import review

# Small training texts, made up for the tests.
WORDS = {"Positive": ["great", "lovely"], "Negative": ["awful", "broken"], "Neutral": ["release", "patch"]}
CONFIG = TrainConfig(min_df=1, max_iter=5)


def _examples(spark, flipped=()):
    rows = []
    for key in range(60):
        label = sorted(WORDS)[key % 3]
        given = "Positive" if key in flipped else label
        rows += [(key, "game", given, f"{WORDS[label][key % 2]} game {key % 5}")] * (1 + key % 2)
    rows += [(None, None, "Mixed", "great patch"), (None, None, "Neutral", None)]
    return prepare_corpus(spark.createDataFrame(rows, schemas.LABELED), keep=("id", "entity", "text"))


def test_cross_validation(spark, tmp_path):
    examples = _examples(spark)
    predicted = review.cross_validate(examples, str(tmp_path / "a"), config=CONFIG)
    rows = predicted.collect()
    assert len(rows) == examples.count() == 91
    folds = defaultdict(set)
    for row in rows:
        folds[row.id].add(row.fold)
        assert row.target_score <= row.score
        assert (row.target == row.predicted_label) <= (row.target_score == row.score)
    assert all(len(found) == 1 for found in folds.values())
    # Only one row has the label "Mixed", so no model that judges it knows the label.
    assert [row.target_score for row in rows if row.target == "Mixed"] == [0.0]

    report = {row.fold: row for row in review.fold_report(predicted, str(tmp_path / "counts")).collect()}
    for fold, row in report.items():
        own = [r for r in rows if fold is None or r.fold == fold]
        assert row.n_rows == len(own)
        assert row.accuracy == pytest.approx(sum(r.target == r.predicted_label for r in own) / len(own))

    # A wrong label does not change what the others say of its own message.
    again = review.cross_validate(_examples(spark, flipped=(4,)), str(tmp_path / "b"), config=CONFIG).collect()
    own, changed = ({(r.predicted_label, round(r.score, 9)) for r in found if r.id == 4} for found in (rows, again))
    assert own == changed


def test_cross_validation_of_nothing(spark, tmp_path):
    predicted = review.cross_validate(_examples(spark).limit(0), str(tmp_path / "none"))
    assert predicted.count() == 0 and "target_score" in predicted.columns


@pytest.mark.parametrize("labels", [3, 2])
def test_explained_predictions_add_up(spark, labels):
    examples = _examples(spark).filter(F.col("target").isin(sorted(WORDS)[:labels]))
    model = train(examples, CONFIG)
    texts = ["great great patch", "awful unheardof", "broken " * 3000, "  ", "", "the"]
    messages = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    messages = messages.select("id", clean_text("text").alias("cleaned_text"))
    predicted = {row.id: row for row in model.predict(messages).collect()}
    constants, seen = {}, defaultdict(list)
    for row in review.explain_predictions(model, messages).collect():
        seen[row.id].append(row)
    assert set(seen) == set(predicted)
    for key, rows in seen.items():
        first = rows[0]
        assert first.sentiment == predicted[key].predicted_label and 0 <= first.log_odds < float("inf")
        rest = first.log_odds - sum(row.contribution for row in rows)
        pair = tuple(sorted((first.sentiment, first.runner_up)))
        signed = rest if pair[0] == first.sentiment else -rest
        assert signed == pytest.approx(constants.setdefault(pair, signed), abs=1e-6)
        if key != 2:
            others = sorted(predicted[key].probabilities)[::-1]
            assert first.log_odds == pytest.approx(math.log(others[0] / others[1]), abs=1e-9)
    assert {(row.term, row.n_occurrences) for row in seen[0]} == {("great", 2), ("patch", 1)}
    assert [row.contribution for row in seen[1] if row.term == "unheardof"] == [0.0]
    assert [(row.term, row.n_occurrences, row.contribution) for row in seen[5]] == [(None, 0, 0.0)]
    assert [row.term for row in seen[4]] == [""]


START = dt.datetime(2026, 1, 5)


def _record(number, minutes, value):
    return 0, number, None, value.encode(), START + dt.timedelta(minutes=minutes)
