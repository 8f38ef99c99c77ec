"""Turning a labelled split into tokenised training documents."""

from __future__ import annotations

from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polarity.functions import clean_text, merge_labels
from polarity.functions.text import remove_stop_words as stop_words_column
from polarity.functions.text import tokenize as tokens_column
from polarity.functions.text import tokens_sql, without_stop_words_sql


def drop_incomplete(df: DataFrame, text_col: str = "text", label_col: str = "sentiment") -> DataFrame:
    """Drop rows with a null text or label. Runs before cleaning, so text that
    cleans to ``''`` stays."""
    return df.dropna(subset=[text_col, label_col])


def prepare_corpus(
    df: DataFrame,
    text_col: str = "text",
    label_col: str = "sentiment",
    merges: dict[str, str] | None = None,
    keep: tuple[str, ...] = ("id", "entity"),
) -> DataFrame:
    """Training examples of a labelled split: ``id, entity, target, cleaned_text``.

    Incomplete rows are dropped first, then ``Irrelevant`` is merged into
    ``Neutral`` (exact match) and the text is cleaned. Repeated rows are kept.
    Extra columns named in ``keep`` pass through.
    """
    return drop_incomplete(df, text_col, label_col).select(
        *keep,
        merge_labels(label_col, merges).alias("target"),
        clean_text(text_col).alias("cleaned_text"),
    )


def text_stage(
    input_col: str = "cleaned_text",
    tokens_col: str = "tokens",
    filtered_col: str = "filtered",
    words: list[str] | None = None,
    empty_for_null: bool = True,
) -> SQLTransformer:
    """One pipeline stage adding the token array and the stop-word-free array.

    It splits exactly like MLlib's ``Tokenizer`` and filters like its
    ``StopWordsRemover`` (Spark's English list unless ``words`` is given,
    ignoring case, keeping order, repeats and ``''``), but with built-in SQL
    expressions that return null for null, so the optimizer may evaluate them
    on any row without failing. With ``empty_for_null`` a null text gives an
    empty filtered array, because the MLlib stages after this one fail on
    null; jobs drop null texts before scoring, so no result depends on it.
    """
    tokens = tokens_sql(f"`{input_col}`")
    filtered = without_stop_words_sql(f"`{tokens_col}`", words)
    if empty_for_null:
        filtered = f"coalesce({filtered}, CAST(array() AS ARRAY<STRING>))"
    statement = (
        f"SELECT *, {filtered} AS `{filtered_col}` "
        f"FROM (SELECT *, {tokens} AS `{tokens_col}` FROM __THIS__)"
    )
    return SQLTransformer(statement=statement)


def tokenize(df: DataFrame, input_col: str = "cleaned_text", output_col: str = "tokens") -> DataFrame:
    """Add the token array of ``input_col``."""
    return df.withColumn(output_col, tokens_column(input_col))


def remove_stop_words(
    df: DataFrame,
    input_col: str = "tokens",
    output_col: str = "filtered",
    words: list[str] | None = None,
) -> DataFrame:
    """Add the token array of ``input_col`` without stop words."""
    return df.withColumn(output_col, stop_words_column(input_col, words))


def filtered_tokens(
    df: DataFrame, text_col: str = "cleaned_text", words: list[str] | None = None
) -> DataFrame:
    """Add ``tokens`` and ``filtered`` (stop words removed) to prepared rows."""
    return remove_stop_words(tokenize(df, text_col, "tokens"), "tokens", "filtered", words)


def explode_tokens(df: DataFrame, keep: list[str], array_col, alias: str = "term") -> DataFrame:
    """One row per element of a token array, with the ``keep`` columns.

    Written as ``explode_outer`` plus a null filter: for a plain ``explode``
    Spark infers a non-empty-array filter and pushes it below the projection
    that computes the array, which then computes the whole tokenising
    expression twice per row. Token arrays hold no null elements, so only the
    padding rows of empty arrays are dropped.
    """
    col = F.col(array_col) if isinstance(array_col, str) else array_col
    return df.select(*keep, F.explode_outer(col).alias(alias)).filter(F.col(alias).isNotNull())
