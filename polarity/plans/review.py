"""Looking into the model: predictions by models that never saw a message, and the words
that decide a prediction."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from polarity.functions import clean_text
from polarity.operators import corpus, metrics
from polarity.operators.features import term_rows
from polarity.operators.model import SentimentModel, TrainConfig, train
from polarity.operators.once import computed_once
from polarity.plans.training import evaluation_of, trained_model
from polarity.sources.scratch import new_run_dir
from polarity.sources.tables import read_table

FOLDS = 5


def fold_of(key: str, folds: int = FOLDS) -> Column:
    """The fold of a key, from 0. All rows of one key lie in one fold, as do those without."""
    return F.pmod(F.xxhash64(key), F.lit(folds)).cast("int")


def _probability_of(label: str, labels: list[str]) -> Column:
    """The predicted probability of the label in a column, 0 if the model does not know it."""
    at = F.array_position(F.array(*map(F.lit, labels)), F.col(label)).cast("int")
    return F.when(at > 0, F.get("probabilities", at - 1)).otherwise(0.0)


def cross_validate(
    prepared: DataFrame, path: str, key: str = "id", config: TrainConfig | None = None, folds: int = FOLDS
) -> DataFrame:
    """``prepared`` examples with ``fold, predicted_label, score, target_score``, each predicted
    by a model that was trained on the other folds only.

    The examples are cleaned once and written to ``path`` by fold, so every training and every
    prediction reads its own folds alone.
    """
    spark = prepared.sparkSession
    dealt = prepared.withColumn("fold", fold_of(key, folds))
    dealt.write.partitionBy("fold").parquet(path)
    examples = spark.read.schema(dealt.schema).parquet(path)
    none = F.lit(None).cast("double")
    parts = [examples.limit(0).select("*", F.lit("").alias("predicted_label"), none.alias("score"), none.alias("target_score"))]
    for fold in range(folds):
        own = examples.filter(F.col("fold") == fold)
        if own.isEmpty():
            continue
        model = train(examples.filter(F.col("fold") != fold), config)
        target_score = _probability_of("target", model.labels).alias("target_score")
        parts.append(model.predict(own).select(*examples.columns, "predicted_label", "score", target_score))
    return reduce(DataFrame.union, parts)


def cross_validated_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every training message as predicted by a model that never saw its id. A low
    ``target_score`` beside a high ``score`` points to a wrong label."""
    corpus_rows = read_table(spark, tables_dir, "labeled_train")
    prepared = corpus.prepare_corpus(corpus_rows, keep=("id", "entity", "text"))
    predicted = cross_validate(prepared, new_run_dir(spark, "cross-validation") + "/examples")
    return predicted.select("id", "entity", "text", "target", "fold", "predicted_label", "score", "target_score")


def fold_report(predictions: DataFrame, path: str) -> DataFrame:
    """``fold, n_rows, accuracy, weighted_f1`` per fold and, with a null fold, over all rows.

    The rows are counted once, into a table of at most one row per fold and pair of labels
    at ``path``.
    """
    pairs = predictions.groupBy("fold", F.col("target").alias("true_label"), "predicted_label")
    pairs.agg(F.count(F.lit(1)).alias("n_rows")).write.parquet(path)
    counted = predictions.sparkSession.read.parquet(path)
    folds = sorted(row.fold for row in counted.select("fold").distinct().collect())
    scopes = [(fold, counted.filter(F.col("fold") == fold)) for fold in folds] + [(None, counted)]
    reports = [
        evaluation_of(scope.groupBy("true_label", "predicted_label").agg(F.sum("n_rows").alias("n_rows"))).select(
            F.lit(fold).cast("int").alias("fold"), F.col("n_valid").alias("n_rows"), "accuracy", "weighted_f1"
        )
        for fold, scope in scopes
    ]
    return reduce(DataFrame.union, reports)


def cross_validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy and weighted F1 of the cross-validated predictions, per fold and over all."""
    path = new_run_dir(spark, "cross-validation") + "/counts"
    return fold_report(cross_validated_predictions(spark, tables_dir), path)


def term_weights(spark: SparkSession, model: SentimentModel) -> DataFrame:
    """``term`` and ``weights``: what one occurrence of a term adds to the margin of each class,
    in index order. One row per vocabulary term."""
    matrix = model.classifier.coefficientMatrix.toArray() * model.idf
    rows = matrix.T.tolist()
    if model.classifier.numClasses == 2 and len(matrix) == 1:
        # A two-class model has coefficients for the second class only.
        rows = [[0.0, *row] for row in rows]
    return spark.createDataFrame(list(zip(model.vocabulary, rows, strict=True)), "term string, weights array<double>")


def explain_predictions(model: SentimentModel, texts: DataFrame) -> DataFrame:
    """Per row of ``texts`` (id, cleaned_text) and term: ``id, term, n_occurrences, sentiment,
    runner_up, log_odds, contribution``.

    ``log_odds`` compares the two most probable labels by their margins, which stay finite where
    a probability is rounded to 0. The contributions and a constant of the two labels add up to
    it. Terms outside the vocabulary contribute 0; a text without terms has one row without term.
    """
    raw = vector_to_array("rawPrediction")
    if len(model.classifier.coefficientMatrix.toArray()) == 1:
        raw = F.array(F.lit(0.0), F.get(raw, F.lit(1)))
    # By falling margin, equal ones in index order, as the model itself chooses.
    ranked = F.sort_array(F.transform(raw, lambda margin, at: F.struct((-margin).alias("below"), at.alias("at"))))
    scored = computed_once(model.pipeline.transform(texts), "_ranked", ranked)
    best, second = F.get("_ranked", F.lit(0)), F.get("_ranked", F.lit(1))
    labels = F.array(*map(F.lit, model.labels))
    judged = scored.select(
        "id", "filtered", best["at"].alias("best"), second["at"].alias("second"), (second["below"] - best["below"]).alias("log_odds")
    )
    terms = term_rows(judged, ["id", "best", "second", "log_odds"])
    # The vocabulary is bounded by the model's settings.
    weighed = terms.join(F.broadcast(term_weights(texts.sparkSession, model)), "term", "left")
    one = F.get("weights", F.col("best")) - F.get("weights", F.col("second"))
    return weighed.select(
        "id",
        "term",
        F.coalesce("count", F.lit(0)).cast("bigint").alias("n_occurrences"),
        F.get(labels, F.col("best")).alias("sentiment"),
        F.get(labels, F.col("second")).alias("runner_up"),
        "log_odds",
        F.coalesce(F.col("count") * one, F.lit(0.0)).alias("contribution"),
    )


def explain_message_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each word of every stored message pushed the model towards its sentiment."""
    messages = read_table(spark, tables_dir, "messages").filter(F.col("raw_data.text").isNotNull())
    texts = messages.select("id", clean_text("raw_data.text").alias("cleaned_text"))
    return explain_predictions(trained_model(spark, tables_dir), texts)
