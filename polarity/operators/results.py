"""Results coming back from the scorer: decoding, id parsing, last-wins, merge."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import VariantType

from polarity import schemas
from polarity.functions import (
    canonical_sentiment,
    decode_result_event,
    is_json_object,
    parse_message_id,
    payload_text,
)
from polarity.operators.once import computed_once

BAD_PAYLOAD = "bad_payload"
BAD_ID = "bad_id"


def decode_results(records: DataFrame) -> DataFrame:
    """Add ``value_text``, ``is_object`` and the decoded ``tweetId, sentiment,
    score`` to result records. ``score`` is 0.0 when missing or null, as the
    consumer's numeric field defaults."""
    text = records.withColumn("value_text", payload_text("value"))
    parsed = F.struct(
        F.coalesce(is_json_object("value_text"), F.lit(False)).alias("is_object"),
        decode_result_event("value_text").alias("result"),
    )
    # Only a payload that is exactly one JSON object counts.
    field = {name: F.when(F.col("_d.is_object"), F.col(f"_d.result.{name}")) for name in ("tweetId", "sentiment", "score")}
    return computed_once(text, "_d", parsed).select(
        *records.columns,
        "value_text",
        F.col("_d.is_object").alias("is_object"),
        field["tweetId"].alias("tweetId"),
        field["sentiment"].alias("sentiment"),
        F.coalesce(field["score"], F.lit(0.0)).alias("score"),
    )


def parse_ids(decoded: DataFrame) -> DataFrame:
    """Add ``id`` (parsed 64-bit message id or null) and ``valid``."""
    parsed = computed_once(decoded, "id", parse_message_id("tweetId"))
    return parsed.withColumn("valid", F.col("id").isNotNull())


def classify_results(records: DataFrame) -> DataFrame:
    """Decode, parse and canonicalise result records in one projection.

    Adds ``reason`` (``bad_payload``, ``bad_id`` or null for a usable result)
    and the stored-form ``canonical`` label.
    """
    parsed = parse_ids(decode_results(records))
    reason = F.when(~F.col("is_object"), F.lit(BAD_PAYLOAD)).when(~F.col("valid"), F.lit(BAD_ID))
    return parsed.withColumn("reason", reason).withColumn(
        "canonical", canonical_sentiment("sentiment")
    )


def valid_results(records: DataFrame) -> DataFrame:
    """Usable results: a JSON object with a parseable id; label canonicalised."""
    return classify_results(records).filter(F.col("reason").isNull())


def latest_results(valid: DataFrame, order_cols: list[str] | None = None) -> DataFrame:
    """The last valid result per id, ``later`` meaning greater ``order_cols``.

    ``max_by`` is a partial aggregate, so a hot id sends one row per map task
    into the shuffle. Output: ``id, sentiment, score, *order_cols, n_results``.
    """
    order_cols = order_cols or schemas.RECORD_ORDER
    order = F.struct(*[F.col(c) for c in order_cols])
    last = F.max_by(F.struct(F.col("canonical").alias("sentiment"), "score", *order_cols), order)
    return valid.groupBy("id").agg(last.alias("_last"), F.count(F.lit(1)).alias("n_results")).select(
        "id",
        "_last.sentiment",
        "_last.score",
        *[F.col(f"_last.{c}") for c in order_cols],
        "n_results",
    )


def set_result(processed: Column | str, sentiment: Column, score: Column) -> Column:
    """Set the two result fields, creating the payload when it is null and
    keeping any other fields it has."""
    p = F.col(processed) if isinstance(processed, str) else processed
    fresh = F.struct(sentiment.alias("sentiment"), score.cast("double").alias("score"))
    updated = p.withField("sentiment", sentiment).withField("score", score.cast("double"))
    return F.when(p.isNull(), fresh).otherwise(updated)


def set_keys(payload: Column | str, values: dict[str, Column]) -> Column:
    """Set some top-level keys of an open (variant) payload, creating it when it is null.

    Every other key keeps its value and type, nested nulls and 64-bit integers included.
    """
    p = F.col(payload) if isinstance(payload, str) else payload
    entries = "map<string,variant>"
    others = F.map_filter(F.variant_get(p, "$", entries), lambda key, _: ~key.isin(list(values)))
    own = F.create_map(*(part for key, value in values.items() for part in (F.lit(key), value.cast("variant"))))
    return F.to_variant_object(F.map_concat(F.coalesce(others, F.create_map().cast(entries)), own))


def apply_results(messages: DataFrame, latest: DataFrame) -> DataFrame:
    """Update-only merge: every message once, with the winning result set on
    matched ids; ids, payloads and times never change and nothing is inserted.

    Both sides hold one row per id, so the join has no hot key. ``processed_data`` is a struct
    of the two result fields, or an open (variant) payload whose other keys stay.
    """
    kind = messages.schema["processed_data"].dataType
    win = latest.select(
        "id", F.col("sentiment").alias("_new_sentiment"), F.col("score").alias("_new_score")
    )
    merged = messages.join(win, "id", "left")
    matched = F.col("_new_sentiment").isNotNull()
    new = {"sentiment": F.col("_new_sentiment"), "score": F.col("_new_score")}
    if isinstance(kind, VariantType):
        updated = set_keys("processed_data", new)
    else:
        kind, updated = schemas.PROCESSED_DATA, set_result("processed_data", *new.values())
    new_processed = F.when(matched, updated).otherwise(F.col("processed_data"))
    return merged.withColumn("processed_data", new_processed.cast(kind)).drop(
        "_new_sentiment", "_new_score"
    )


def match_results(valid: DataFrame, messages: DataFrame) -> DataFrame:
    """Valid results paired with the stored message of their id."""
    return valid.join(messages.select("id", "ingested_at"), "id", "inner")


def orphan_results(valid: DataFrame, messages: DataFrame) -> DataFrame:
    """Valid results whose id is not stored; the merge cannot apply them."""
    return valid.join(messages.select("id"), "id", "left_anti")
