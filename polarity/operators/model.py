"""Training, saving, loading and applying the sentiment model.

The fitted model is one MLlib ``PipelineModel``:

    tokens and stop words (SQL) -> CountVectorizerModel -> ElementwiseProduct(idf)
        -> LogisticRegressionModel -> IndexToString

The vocabulary, document frequencies and label order come from DataFrame
aggregations (one pass each, partial aggregation before every shuffle), so the
only driver-side data are model-sized: at most ``vocab_size`` terms, one IDF
weight per term and one name per class. Cleaning is not a stage; the same
``clean_text`` column function feeds both training and scoring.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (
    CountVectorizerModel,
    ElementwiseProduct,
    IndexToString,
    StringIndexerModel,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from pyspark.storagelevel import StorageLevel

from polarity.functions import clean_text
from polarity.operators.corpus import filtered_tokens, text_stage
from polarity.operators.features import (
    DEFAULT_MIN_DF,
    DEFAULT_VOCAB_SIZE,
    Vocabulary,
    fit_vocabulary,
)


@dataclass(frozen=True)
class TrainConfig:
    """Hyper-parameters of the model; the defaults are the service's."""

    vocab_size: int = DEFAULT_VOCAB_SIZE
    min_df: int = DEFAULT_MIN_DF
    max_iter: int = 20
    reg_param: float = 0.01
    elastic_net: float = 0.0
    stop_words: tuple[str, ...] | None = None


def label_counts(prepared: DataFrame, label_col: str = "target") -> DataFrame:
    """``label, n_rows, label_idx``: labels numbered from 0 by descending
    frequency, ties by label ascending. The table has one row per class."""
    counts = prepared.groupBy(F.col(label_col).alias("label")).agg(F.count(F.lit(1)).alias("n_rows"))
    # One row per class, so a single ordered window is cheap.
    order = F.row_number().over(Window.orderBy(F.desc("n_rows"), F.asc("label")))
    return counts.withColumn("label_idx", (order - 1).cast("int"))


def fit_labels(prepared: DataFrame, label_col: str = "target") -> tuple[list[str], int]:
    """Label names in index order and the number of rows; the collected table
    has one row per class."""
    rows = label_counts(prepared, label_col).orderBy("label_idx").collect()
    return [r["label"] for r in rows], sum(int(r["n_rows"]) for r in rows)


def label_indexer(labels: list[str], input_col: str = "target", output_col: str = "label") -> StringIndexerModel:
    """Label to index; rows whose label is not in ``labels`` are dropped."""
    return StringIndexerModel.from_labels(
        labels, inputCol=input_col, outputCol=output_col, handleInvalid="skip"
    )


def encode_labels(df: DataFrame, labels: list[str], input_col: str = "target", output_col: str = "label_idx") -> DataFrame:
    """Attach the index of each row's label, dropping rows with an unseen label."""
    return label_indexer(labels, input_col, output_col).transform(df).withColumn(
        output_col, F.col(output_col).cast("int")
    )


@dataclass
class SentimentModel:
    """A fitted pipeline plus the facts needed to explain it."""

    pipeline: PipelineModel
    n_train: int = 0
    extra: dict = field(default_factory=dict)

    @property
    def labels(self) -> list[str]:
        return list(self.pipeline.stages[-1].getLabels())

    @property
    def vocabulary(self) -> list[str]:
        return list(self.pipeline.stages[1].vocabulary)

    @property
    def idf(self) -> list[float]:
        return list(self.pipeline.stages[2].getScalingVec().toArray())

    @property
    def classifier(self):
        return self.pipeline.stages[3]

    def predict(self, prepared: DataFrame, text_col: str = "cleaned_text") -> DataFrame:
        """Add ``probabilities`` (class order), ``predicted_label`` and ``score``,
        the probability of the predicted class, to rows with cleaned text."""
        return predict(self.pipeline, prepared, text_col)

    def save(self, path: str) -> None:
        """Save the pipeline, overwriting; the label order lives in its last stage."""
        self.pipeline.write().overwrite().save(path)

    @classmethod
    def load(cls, path: str) -> SentimentModel:
        return cls(PipelineModel.load(path))


INTERNAL_COLUMNS = ("tokens", "filtered", "tf", "features", "rawPrediction", "probability", "prediction")


def class_probabilities(probability: str = "probability"):
    """The probability vector as an array, one value per class in index order."""
    return vector_to_array(F.col(probability))


def confidence(probabilities: str = "probabilities", prediction: str = "prediction"):
    """Probability of the predicted class (index is 0-based): between 1/K and 1,
    a confidence rather than a signed polarity."""
    return F.element_at(F.col(probabilities), F.col(prediction).cast("int") + 1)


def decode_labels(
    df: DataFrame, labels: list[str], input_col: str = "prediction", output_col: str = "predicted_label"
) -> DataFrame:
    """Class index back to its label name."""
    return IndexToString(inputCol=input_col, outputCol=output_col, labels=labels).transform(df)


def predict(pipeline: PipelineModel, prepared: DataFrame, text_col: str = "cleaned_text") -> DataFrame:
    """Apply a fitted pipeline; all intermediate columns are dropped again."""
    if text_col != "cleaned_text":
        prepared = prepared.withColumnRenamed(text_col, "cleaned_text")
    scored = pipeline.transform(prepared)
    return (
        scored.withColumn("probabilities", class_probabilities())
        .withColumn("score", confidence())
        .drop(*INTERNAL_COLUMNS)
    )


#: Training rows of one partition. Files can hold millions of rows that only one task can read.
PARTITION_ROWS = 200_000


def train(train_prepared: DataFrame, config: TrainConfig | None = None) -> SentimentModel:
    """Fit the model on prepared training rows (``target``, ``cleaned_text``).

    The filtered token arrays are computed once and persisted; the term statistics and the
    logistic regression read them. Large inputs are dealt evenly over partitions before, so
    what one task holds does not depend on how the files are cut.
    """
    config = config or TrainConfig()
    words = list(config.stop_words) if config.stop_words is not None else None
    labels, n_train = fit_labels(train_prepared)
    if not labels:
        raise ValueError("the training split has no complete rows")
    examples = train_prepared.select("target", "cleaned_text")
    if n_train > PARTITION_ROWS:
        tasks = examples.sparkSession.sparkContext.defaultParallelism
        examples = examples.repartition(max(tasks, -(-n_train // PARTITION_ROWS)))
    docs = filtered_tokens(examples, words=words).select("target", "filtered")
    docs = docs.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        vocab = fit_vocabulary(docs, n_train, "filtered", config.vocab_size, config.min_df)
        stages = feature_stages(vocab, config)
        features = docs
        for stage in stages[1:]:
            features = stage.transform(features)
        features = label_indexer(labels).transform(features)
        lr = LogisticRegression(
            featuresCol="features",
            labelCol="label",
            maxIter=config.max_iter,
            regParam=config.reg_param,
            elasticNetParam=config.elastic_net,
        )
        classifier = lr.fit(features)
    finally:
        docs.unpersist()
    to_label = IndexToString(inputCol="prediction", outputCol="predicted_label", labels=labels)
    pipeline = PipelineModel(stages=[*stages, classifier, to_label])
    return SentimentModel(pipeline, n_train=n_train, extra={"vocabulary": vocab})


def feature_stages(vocab: Vocabulary, config: TrainConfig) -> list:
    """Tokenizer, stop words, counts over the vocabulary and IDF weighting."""
    words = list(config.stop_words) if config.stop_words is not None else None
    return [
        text_stage("cleaned_text", "tokens", "filtered", words),
        CountVectorizerModel.from_vocabulary(vocab.terms, inputCol="filtered", outputCol="tf"),
        ElementwiseProduct(
            scalingVec=Vectors.dense(vocab.idf), inputCol="tf", outputCol="features"
        ),
    ]


def score_texts(model: SentimentModel, df: DataFrame, text_col: str = "text") -> DataFrame:
    """Clean raw texts and predict; ``text_col`` must not be null."""
    return model.predict(df.withColumn("cleaned_text", clean_text(text_col)))
