"""Jobs over the labelled corpus: preparation, features, training, evaluation.

Every public function here takes ``(spark, tables_dir)``, reads the labelled
splits of ``tables_dir`` and returns a DataFrame. Jobs that need the fitted
model train it once per input folder and configuration and reuse it.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from polarity import functions as pf
from polarity.operators import corpus, features, metrics
from polarity.operators import model as mdl
from polarity.operators.model import SentimentModel, TrainConfig, label_counts, train
from polarity.operators.once import computed_once
from polarity.operators.sketches import frequent_terms
from polarity.operators.topk import top_k_per_group
from polarity.sources.scratch import new_run_dir
from polarity.sources.tables import read_table, table_path

TOP_TERMS_PER_LABEL = 20
SKETCH_CAPACITY = 1000


# ---------------------------------------------------------------- inputs


def prepared_split(spark: SparkSession, tables_dir: str, split: str = "train") -> DataFrame:
    """Prepared rows (``id, entity, target, cleaned_text``) of one split."""
    name = "labeled_train" if split == "train" else "labeled_valid"
    return corpus.prepare_corpus(read_table(spark, tables_dir, name))


def training_docs(spark: SparkSession, tables_dir: str, split: str = "train") -> DataFrame:
    """Prepared rows with ``tokens`` and stop-word-free ``filtered`` arrays."""
    return corpus.filtered_tokens(prepared_split(spark, tables_dir, split))


_MODELS: dict[tuple, SentimentModel] = {}
_MODELS_LOCK = threading.Lock()


def _input_key(spark: SparkSession, tables_dir: str) -> tuple:
    """The training table's files as Spark sees them, on any file system: how many there
    are, their total size, the latest change and a sum over their names."""
    files = (
        spark.read.parquet(table_path(tables_dir, "labeled_train"))
        .select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
        .distinct()
    )
    name = F.xxhash64("file_path").cast("decimal(38,0)")
    latest = F.max("file_modification_time").cast("string")
    return tuple(files.agg(F.count("*"), F.sum("file_size"), latest, F.sum(name)).first())


def trained_model(
    spark: SparkSession, tables_dir: str, config: TrainConfig | None = None
) -> SentimentModel:
    """The model fitted on the training split of ``tables_dir`` (memoised)."""
    config = config or TrainConfig()
    key = (spark.sparkContext.applicationId, _input_key(spark, tables_dir), config)
    with _MODELS_LOCK:
        model = _MODELS.get(key)
    if model is None:
        model = train(prepared_split(spark, tables_dir, "train"), config)
        with _MODELS_LOCK:
            _MODELS[key] = model
    return model


def vocabulary_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``term, total_count, doc_count, idf`` of the model vocabulary, in feature order."""
    docs, config = training_docs(spark, tables_dir), TrainConfig()
    vocabulary = features.fit_vocabulary(
        docs, docs.count(), vocab_size=config.vocab_size, min_df=config.min_df
    )
    return vocabulary.to_frame(spark)


def hold_out_predictions(spark: SparkSession, tables_dir: str, encoded_only: bool = True) -> DataFrame:
    """Predictions for prepared hold-out rows; with ``encoded_only`` only rows
    whose label the training split had (the rows the metrics count)."""
    model = trained_model(spark, tables_dir)
    valid = prepared_split(spark, tables_dir, "valid")
    if encoded_only:
        valid = mdl.encode_labels(valid, model.labels)
    return model.predict(valid)


# ---------------------------------------------------------------- preparation


def prepare_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training examples: incomplete rows dropped, labels merged, text cleaned."""
    return prepared_split(spark, tables_dir, "train")


def clean_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every corpus row with its cleaned text (nulls and repeats kept)."""
    df = read_table(spark, tables_dir, "labeled_train")
    return df.select("id", "text", pf.clean_text("text").alias("cleaned_text"))


def clean_text_steps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every corpus row with each cleaning stage as its own column."""
    df = read_table(spark, tables_dir, "labeled_train")
    steps = pf.clean_text_steps(F.col("text"))
    return df.select("id", "text", *[c.alias(name) for name, c in steps.items()])


def tokenize_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of each prepared training row, as the model's tokenizer splits them."""
    df = corpus.tokenize(prepared_split(spark, tables_dir, "train"))
    return df.select("id", "cleaned_text", "tokens", F.size("tokens").alias("n_tokens"))


def remove_stop_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of each prepared training row without the default English stop words."""
    df = training_docs(spark, tables_dir, "train")
    return df.select("id", "tokens", "filtered", F.size("filtered").alias("n_filtered"))


def empty_after_cleaning(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepared training rows left with no word after cleaning and stop words."""
    raw = read_table(spark, tables_dir, "labeled_train")
    prepared = corpus.prepare_corpus(raw, keep=("id", "text"))
    docs = corpus.filtered_tokens(prepared)
    return docs.filter(F.forall("filtered", lambda t: t == F.lit(""))).select(
        "id", "text", "cleaned_text", "filtered"
    )


def token_count_stats_by_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message length in tokens per label, before and after stop-word removal."""
    docs = training_docs(spark, tables_dir, "train")
    return docs.groupBy("target").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(F.size("tokens")).alias("avg_tokens"),
        F.max(F.size("tokens")).alias("max_tokens"),
        F.avg(F.size("filtered")).alias("avg_filtered"),
        F.max(F.size("filtered")).alias("max_filtered"),
    )


def label_distribution_by_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label counts per split, before and after preparation."""
    parts = []
    for split, name in (("train", "labeled_train"), ("valid", "labeled_valid")):
        df = read_table(spark, tables_dir, name).select("sentiment", "text")
        parts.append(df.withColumn("split", F.lit(split)))
    both = parts[0].unionByName(parts[1])
    complete = F.col("text").isNotNull() & F.col("sentiment").isNotNull()
    return both.groupBy("split", "sentiment").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(complete, F.lit(1))).alias("n_prepared"),
    ).withColumn("target", pf.merge_labels("sentiment"))


def sentiment_share_by_entity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each prepared training label per entity."""
    counts = prepared_split(spark, tables_dir, "train").groupBy("entity", "target").agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    # At most one row per label within an entity, so the window is small.
    per_entity = Window.partitionBy("entity")
    return counts.withColumn("share", F.col("n_rows") / F.sum("n_rows").over(per_entity))


def train_valid_text_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned hold-out texts that also occur in the training split."""

    def per_text(split: str) -> DataFrame:
        return prepared_split(spark, tables_dir, split).groupBy("cleaned_text").agg(
            F.count(F.lit(1)).alias(f"n_{split}"),
            F.min("target").alias(f"min_{split}"),
            F.max("target").alias(f"max_{split}"),
        )

    joined = per_text("train").join(per_text("valid"), "cleaned_text", "inner")
    same = (
        (F.col("min_train") == F.col("max_train"))
        & (F.col("min_valid") == F.col("max_valid"))
        & (F.col("min_train") == F.col("min_valid"))
    )
    return joined.select(
        "cleaned_text", F.col("n_train"), F.col("n_valid"), same.alias("same_target")
    )


def corpus_duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exactly repeated rows of the training file (nulls equal to nulls)."""
    df = read_table(spark, tables_dir, "labeled_train")
    return (
        df.groupBy("id", "entity", "sentiment", "text")
        .agg(F.count(F.lit(1)).alias("n_copies"))
        .filter(F.col("n_copies") > 1)
    )


# ---------------------------------------------------------------- features


def term_document_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences and documents per training term, for terms in >= 5 documents."""
    return features.term_stats(training_docs(spark, tables_dir, "train"))


def vocabulary_topk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The model vocabulary: up to 5,000 most frequent eligible terms."""
    return vocabulary_frame(spark, tables_dir).select("term", "total_count")


def idf_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inverse document frequency of every vocabulary term."""
    return vocabulary_frame(spark, tables_dir).select("term", "doc_count", "idf")


def _distinct_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    # Identical (id, cleaned_text) rows share one identity and one vector.
    docs = prepared_split(spark, tables_dir, "train").select("id", "cleaned_text").dropDuplicates()
    return corpus.filtered_tokens(docs)


def term_frequency_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sparse raw counts of each training document over the vocabulary."""
    vocab = vocabulary_frame(spark, tables_dir)
    return features.term_frequency_rows(
        _distinct_documents(spark, tables_dir), vocab, ["id", "cleaned_text"]
    )


def tfidf_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sparse TF-IDF weights of each training document (no length normalisation)."""
    vocab = vocabulary_frame(spark, tables_dir)
    rows = features.term_frequency_rows(
        _distinct_documents(spark, tables_dir), vocab, ["id", "cleaned_text"]
    )
    return rows.join(F.broadcast(vocab.select("term", "idf")), "term").select(
        "id", "cleaned_text", "term", (F.col("count") * F.col("idf")).alias("weight")
    )


def vocabulary_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of filtered tokens per split that the model vocabulary covers."""
    vocab = F.broadcast(vocabulary_frame(spark, tables_dir).select("term", F.lit(1).alias("known")))
    parts = []
    for split in ("train", "valid"):
        docs = training_docs(spark, tables_dir, split).select("filtered")
        docs = docs.withColumn("row_id", F.monotonically_increasing_id()).withColumn(
            "split", F.lit(split)
        )
        parts.append(docs)
    docs = parts[0].unionByName(parts[1])
    terms = docs.select("split", "row_id", F.explode_outer("filtered").alias("term"))
    flagged = terms.join(vocab, "term", "left")
    # Rows of one document sit together in a task, so partial aggregation
    # leaves about one row per document for the shuffle.
    per_row = flagged.groupBy("split", "row_id").agg(
        F.count("term").alias("n_tokens"),
        F.count(F.when(F.col("known") == 1, F.lit(1))).alias("n_covered"),
    )
    return per_row.groupBy("split").agg(
        F.sum("n_tokens").cast("bigint").alias("n_tokens"),
        F.sum("n_covered").cast("bigint").alias("n_covered"),
        F.try_divide(F.sum("n_covered").cast("double"), F.sum("n_tokens")).alias("coverage"),
        F.count(F.when(F.col("n_covered") == 0, F.lit(1))).alias("n_rows_without_term"),
    )


def top_terms_by_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 most frequent non-empty terms of each prepared training label."""
    docs = training_docs(spark, tables_dir, "train")
    counts = (
        corpus.explode_tokens(docs, ["target"], "filtered")
        .filter(F.col("term") != F.lit(""))
        .groupBy("target", "term")
        .agg(F.count(F.lit(1)).alias("n_occurrences"))
    )
    ranked = top_k_per_group(
        counts,
        ["target"],
        [F.desc("n_occurrences"), F.asc("term")],
        TOP_TERMS_PER_LABEL,
        salt_of=F.col("term"),
        rank_col="term_rank",
    )
    return ranked.select("target", "term", "n_occurrences", F.col("term_rank").cast("int"))


def approx_term_topk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequent filtered terms of the training split in one bounded-memory pass."""
    docs = training_docs(spark, tables_dir, "train")
    return frequent_terms(docs, "filtered", SKETCH_CAPACITY)


# ---------------------------------------------------------------- labels and model


def label_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training labels numbered from 0 by descending frequency (ties by label)."""
    return label_counts(prepared_split(spark, tables_dir, "train"))


def encode_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hold-out rows with their training label index; unseen labels dropped."""
    labels = [r["label"] for r in label_index(spark, tables_dir).orderBy("label_idx").collect()]
    valid = prepared_split(spark, tables_dir, "valid")
    return mdl.encode_labels(valid, labels).select("id", "target", "label_idx")


def classifier_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fitted coefficients per class and vocabulary term, with each class's intercept."""
    model = trained_model(spark, tables_dir)
    lr = model.classifier
    labels = model.labels
    vocab = model.vocabulary
    matrix = lr.coefficientMatrix.toArray()
    intercepts = list(lr.interceptVector.toArray())
    # A two-class fit is binomial: one row of coefficients, for the second class.
    row_labels = labels if len(matrix) == len(labels) else labels[1:]
    first_idx = 0 if len(matrix) == len(labels) else 1
    rows = []
    for k, (label, coefs, b) in enumerate(zip(row_labels, matrix, intercepts)):
        for j, term in enumerate(vocab):
            rows.append((label, first_idx + k, float(b), j, term, float(coefs[j])))
    # Model-sized: one row per class and vocabulary term.
    return spark.createDataFrame(
        rows,
        "label string, label_idx int, intercept double, feature_idx int, term string, coefficient double",
    )


def predict_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted label and confidence for every prepared hold-out row."""
    preds = hold_out_predictions(spark, tables_dir, encoded_only=False)
    return preds.select("id", "cleaned_text", "probabilities", "predicted_label", "score")


def model_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the model (overwriting), load it in a fresh reader and compare predictions."""
    model = trained_model(spark, tables_dir)
    path = new_run_dir(spark, "model") + "/sentiment_model"
    model.save(path)
    loaded = SentimentModel.load(path)
    valid = prepared_split(spark, tables_dir, "valid").select("id", "cleaned_text")
    before = model.predict(valid).select(
        "id",
        "cleaned_text",
        F.col("predicted_label").alias("label_before"),
        F.col("score").alias("score_before"),
    )
    after = loaded.predict(before)
    same = (F.col("predicted_label") == F.col("label_before")) & (
        F.col("score") == F.col("score_before")
    )
    return after.select("id", "cleaned_text", "predicted_label", "score", same.alias("same"))


def _evaluation_row(preds: DataFrame) -> DataFrame:
    return evaluation_of(metrics.confusion(preds))


def evaluation_of(confusion: DataFrame) -> DataFrame:
    """One row: the rows counted in ``confusion``, their accuracy and weighted F1."""
    return metrics.per_class(confusion).agg(
        F.sum("support").cast("bigint").alias("n_valid"),
        F.try_divide(F.sum("tp").cast("double"), F.sum("support")).alias("accuracy"),
        F.try_divide(F.sum(F.col("support") * F.col("f1")), F.sum("support")).alias("weighted_f1"),
    )


def train_sentiment_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on the training split, evaluate on the hold-out split, save the model."""
    model = trained_model(spark, tables_dir)
    path = new_run_dir(spark, "model") + "/sentiment_model"
    model.save(path)
    ev = _evaluation_row(hold_out_predictions(spark, tables_dir))
    labels = F.array(*[F.lit(x) for x in model.labels])
    return ev.select(
        F.lit(model.n_train).cast("bigint").alias("n_train"),
        "n_valid",
        F.lit(len(model.vocabulary)).cast("int").alias("vocab_size"),
        labels.alias("labels"),
        "accuracy",
        "weighted_f1",
    )


def evaluate_saved_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy and weighted F1 of a model loaded back from storage."""
    path = new_run_dir(spark, "model") + "/sentiment_model"
    trained_model(spark, tables_dir).save(path)
    loaded = SentimentModel.load(path)
    valid = mdl.encode_labels(prepared_split(spark, tables_dir, "valid"), loaded.labels)
    return _evaluation_row(loaded.predict(valid))


# ---------------------------------------------------------------- metrics


def eval_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of hold-out rows predicted right."""
    return metrics.accuracy_from_confusion(metrics.confusion(hold_out_predictions(spark, tables_dir)))


def eval_weighted_f1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Support-weighted F1 of the hold-out predictions."""
    return metrics.weighted_f1_from_confusion(metrics.confusion(hold_out_predictions(spark, tables_dir)))


def classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support, plus the summary rows."""
    return metrics.classification_report(metrics.confusion(hold_out_predictions(spark, tables_dir)))


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hold-out rows per true and predicted label."""
    return metrics.confusion(hold_out_predictions(spark, tables_dir))


def accuracy_by_entity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hold-out accuracy per entity."""
    preds = hold_out_predictions(spark, tables_dir)
    right = F.col("target") == F.col("predicted_label")
    return preds.groupBy("entity").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(right, F.lit(1))).alias("n_correct"),
    ).withColumn("accuracy", F.col("n_correct") / F.col("n"))


def misclassified_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hold-out rows the model gets wrong, with the original text."""
    model = trained_model(spark, tables_dir)
    raw = read_table(spark, tables_dir, "labeled_valid")
    valid = mdl.encode_labels(corpus.prepare_corpus(raw, keep=("id", "entity", "text")), model.labels)
    preds = computed_once(model.predict(valid), "_p", F.struct("predicted_label", "score"))
    return preds.filter(F.col("_p.predicted_label") != F.col("target")).select(
        "id", "entity", "text", "target", "_p.predicted_label", "_p.score"
    )


def hold_out_sentiment_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hold-out rows per predicted (stored-form) sentiment, with confidence stats."""
    preds = hold_out_predictions(spark, tables_dir, encoded_only=False)
    return preds.groupBy(pf.canonical_sentiment("predicted_label").alias("sentiment")).agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.avg("score").alias("avg_score"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
    )


CONFIDENCE_BANDS = 10


def score_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hold-out accuracy per band of the model's confidence (0.0-0.1, ..., 0.9-1.0).

    A calibrated score means the rows of a band are right about as often as
    their mean score says, so the stored score can be read as a probability.
    """
    preds = hold_out_predictions(spark, tables_dir)
    band = F.least(F.floor(F.col("score") * CONFIDENCE_BANDS), F.lit(CONFIDENCE_BANDS - 1))
    right = F.col("target") == F.col("predicted_label")
    per_band = preds.groupBy(band.cast("int").alias("band")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(right, F.lit(1))).alias("n_correct"),
        F.avg("score").alias("avg_score"),
    )
    return per_band.select(
        (F.col("band") / F.lit(CONFIDENCE_BANDS)).alias("band_start"),
        ((F.col("band") + 1) / F.lit(CONFIDENCE_BANDS)).alias("band_end"),
        "n_rows",
        "n_correct",
        (F.col("n_correct") / F.col("n_rows")).alias("accuracy"),
        "avg_score",
    )


# Settings compared by retrain_comparison: the service's default, a smaller
# vocabulary and a stronger L2 penalty.
COMPARED_SETTINGS = (
    ("default", TrainConfig()),
    ("vocabulary_1000", TrainConfig(vocab_size=1000)),
    ("l2_0.1", TrainConfig(reg_param=0.1)),
)


def retrain_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hold-out accuracy and weighted F1 of the model under a few settings,
    trained on the same split and scored on the same hold-out rows, to choose
    the vocabulary size and regularisation."""
    valid = prepared_split(spark, tables_dir, "valid")
    rows = None
    for name, config in COMPARED_SETTINGS:
        model = trained_model(spark, tables_dir, config)
        preds = model.predict(mdl.encode_labels(valid, model.labels))
        row = _evaluation_row(preds).select(
            F.lit(name).alias("setting"),
            F.lit(config.vocab_size).alias("max_vocab_size"),
            F.lit(len(model.vocabulary)).alias("vocab_size"),
            F.lit(config.reg_param).alias("reg_param"),
            "n_valid",
            "accuracy",
            "weighted_f1",
        )
        rows = row if rows is None else rows.unionByName(row)
    return rows
