"""Merging scored results into the stored messages, and auditing the results.

``write_back_batch`` is the job: decode a batch of result records, set aside
undecodable payloads and unparseable ids, report results whose message is not
stored, and record the last result per id. It runs on a whole table and on each
micro-batch of a result stream alike; the store's merge-on-read makes the last
result (by publication time, partition, offset) win across batches, so a
replayed or late batch changes nothing it should not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from polarity import functions as pf
from polarity import schemas
from polarity.operators import results as res
from polarity.operators.asof import last_not_after
from polarity.operators.events import decode_raw_records
from polarity.operators.submissions import assign_ids, to_raw_events
from polarity.sources.scratch import new_run_dir
from polarity.sources.store import MessageStore
from polarity.sources.tables import read_table, table_path
from polarity.sources.topics import FileTopic, keyed_records

INVALID = "invalid_results"
ORPHANS = "orphan_results"
HOT_ID = 1


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "result_events")


def _valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return res.valid_results(_records(spark, tables_dir))


def write_back_batch(records: DataFrame, store: MessageStore, batch: str) -> None:
    """Apply one batch of result records to ``store`` (update only).

    The classified batch feeds three outputs, so it is persisted for the
    duration of the batch.
    """
    classified = res.classify_results(records).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        store.quarantine(
            classified.filter(F.col("reason").isNotNull()).select(
                *schemas.RECORD_ORDER, "reason", "value_text"
            ),
            INVALID,
            batch,
        )
        valid = classified.filter(F.col("reason").isNull())
        stored_ids = store.near(valid.select("id")).select("id")
        store.quarantine(
            res.orphan_results(valid, stored_ids).select(*schemas.RECORD_ORDER, "tweetId", "id"),
            ORPHANS,
            batch,
        )
        store.add_results(res.latest_results(valid), batch, store.model_version())
    finally:
        classified.unpersist()


def write_back_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The store after merging every result, last result per message winning."""
    run = new_run_dir(spark, "write-back")
    store = MessageStore(spark, f"{run}/store", snapshot=table_path(tables_dir, "messages"))
    write_back_batch(_records(spark, tables_dir), store, "results-0")
    return store.messages()


def merged_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages with the latest results applied, computed without writing."""
    messages = read_table(spark, tables_dir, "messages")
    return res.apply_results(messages, res.latest_results(_valid(spark, tables_dir)))


# ------------------------------------------------------------------ decoding


def decode_result_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded results of every record that is a JSON object; bad ones set aside."""
    classified = res.classify_results(_records(spark, tables_dir))
    store = MessageStore(spark, f"{new_run_dir(spark, 'decode-results')}/store")
    store.quarantine(
        classified.filter(~F.col("is_object")).select(*schemas.RECORD_ORDER, "value_text"),
        "undecodable_results",
        "decode-0",
    )
    return classified.filter(F.col("is_object")).select(
        "partition_id", "record_offset", "published_at", "tweetId", "sentiment", "score"
    )


def encode_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded results encoded again as one JSON object each (nulls omitted)."""
    decoded = res.decode_results(_records(spark, tables_dir)).filter("is_object")
    return decoded.select(
        "partition_id", "record_offset", pf.encode_json("tweetId", "sentiment", "score").alias("value")
    )


def canonical_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw result label, its stored form and how often it occurs."""
    decoded = res.decode_results(_records(spark, tables_dir)).filter(F.col("is_object"))
    return decoded.groupBy(F.col("sentiment").alias("raw_sentiment")).agg(
        F.count(F.lit(1)).alias("n_results")
    ).select("raw_sentiment", pf.canonical_sentiment("raw_sentiment").alias("sentiment"), "n_results")


def parse_result_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each decoded result's id parsed as a 64-bit message id, or invalid."""
    decoded = res.parse_ids(res.decode_results(_records(spark, tables_dir))).filter(F.col("is_object"))
    return decoded.select("partition_id", "record_offset", "tweetId", "id", "valid")


def invalid_result_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records the merge skips: undecodable payloads and unparseable ids."""
    classified = res.classify_results(_records(spark, tables_dir))
    return classified.filter(F.col("reason").isNotNull()).select(
        "partition_id", "record_offset", "published_at", "reason", "value_text"
    )


# ------------------------------------------------------------------ merge views


def latest_result_per_message(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last valid result of every id, with its position and result count."""
    latest = res.latest_results(_valid(spark, tables_dir))
    return latest.select("id", "sentiment", "score", "partition_id", "record_offset", "n_results")


def match_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid results paired with their stored message."""
    matched = res.match_results(_valid(spark, tables_dir), read_table(spark, tables_dir, "messages"))
    return matched.select(
        "partition_id",
        "record_offset",
        "id",
        F.col("canonical").alias("sentiment"),
        "score",
        "ingested_at",
    )


def orphan_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid results whose id is not stored."""
    orphans = res.orphan_results(_valid(spark, tables_dir), read_table(spark, tables_dir, "messages"))
    return orphans.select("partition_id", "record_offset", "published_at", "tweetId", "id")


NO_EVENT = "no_event"
OTHER_TEXT = "other_text"


def results_from_other_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages whose winning result was made from another text than the stored one.

    A result belongs to the last event with a text that was published under its id until
    then. ``no_event`` marks results that no event explains.
    """
    stored = read_table(spark, tables_dir, "messages").select("id", F.col("raw_data.text").alias("_stored"))
    latest = res.latest_results(_valid(spark, tables_dir)).select("id", "sentiment", "published_at")
    raw = decode_raw_records(read_table(spark, tables_dir, "raw_events")).filter(F.col("text").isNotNull())
    events = raw.select(*schemas.RECORD_ORDER, "text", pf.parse_message_id("tweetId").alias("id"))
    explained = last_not_after(latest.join(stored, "id"), events, "id", "published_at", schemas.RECORD_ORDER[1:])
    reason = F.when(F.col("event").isNull(), F.lit(NO_EVENT)).when(
        ~F.col("event.text").eqNullSafe(F.col("_stored")), F.lit(OTHER_TEXT)
    )
    return explained.withColumn("reason", reason).filter(F.col("reason").isNotNull()).select(
        "id",
        "sentiment",
        F.col("published_at").alias("result_published_at"),
        F.col("event.published_at").alias("event_published_at"),
        F.col("event.text").alias("event_text"),
        "reason",
    )


def result_label_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored messages whose results disagree, with the label that stuck.

    The distinct labels per id are gathered by a partial aggregate before the
    join, so a hot id contributes one small set per map task.
    """
    order = F.struct(*[F.col(c) for c in schemas.RECORD_ORDER])
    per_id = _valid(spark, tables_dir).groupBy("id").agg(
        F.count(F.lit(1)).alias("n_results"),
        F.array_sort(F.collect_set("canonical")).alias("labels"),
        F.max_by("canonical", order).alias("final_sentiment"),
    )
    stored = read_table(spark, tables_dir, "messages").select("id")
    return per_id.filter(F.size("labels") >= 2).join(stored, "id", "left_semi")


def unscored_after_write_back(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored messages still without a result after the merge."""
    merged = merged_messages(spark, tables_dir)
    return merged.filter(F.col("processed_data").isNull()).select(
        "id", "ingested_at", F.col("raw_data.text").isNotNull().alias("has_text")
    )


def result_changes_on_write_back(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored results the merge changes, from what to what."""
    messages = read_table(spark, tables_dir, "messages").select(
        "id", F.col("processed_data").alias("old")
    )
    latest = res.latest_results(_valid(spark, tables_dir))
    joined = messages.join(latest.select("id", "sentiment", "score"), "id", "inner")
    new = res.set_result("old", F.col("sentiment"), F.col("score"))
    joined = joined.withColumn("new", new)
    changed = ~F.col("old").eqNullSafe(F.col("new"))
    change = (
        F.when(F.col("old").isNull(), F.lit("first_result"))
        .when(~F.col("old.sentiment").eqNullSafe(F.col("new.sentiment")), F.lit("label_changed"))
        .otherwise(F.lit("score_changed"))
    )
    return joined.filter(changed).select(
        "id",
        F.col("old.sentiment").alias("old_sentiment"),
        F.col("old.score").alias("old_score"),
        F.col("new.sentiment").alias("new_sentiment"),
        F.col("new.score").alias("new_score"),
        change.alias("change"),
    )


def republish_unscored_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw events published again for messages still unscored after the merge."""
    merged = merged_messages(spark, tables_dir)
    unscored = merged.filter(
        F.col("processed_data").isNull() & F.col("raw_data.text").isNotNull()
    )
    events = to_raw_events(unscored, keep=("ingested_at",))
    topic = FileTopic(spark, f"{new_run_dir(spark, 'republish')}/raw_events")
    topic.publish(keyed_records(events, "tweetId", "value", "ingested_at"), "republish-0")
    return events.select("tweetId", "text", "timestamp", "value")


def sentiment_by_source_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored messages per day, channel and stored sentiment after the merge."""
    merged = merged_messages(spark, tables_dir)
    return merged.groupBy(
        F.to_date("ingested_at").alias("day"),
        F.col("raw_data.source").alias("source"),
        F.col("processed_data.sentiment").alias("sentiment"),
    ).agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.avg("processed_data.score").alias("avg_score"),
    )


# ------------------------------------------------------------------ result statistics


def score_stats_by_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confidence statistics per stored-form sentiment over all valid results."""
    return _valid(spark, tables_dir).groupBy(F.col("canonical").alias("sentiment")).agg(
        F.count(F.lit(1)).alias("n_results"),
        F.avg("score").alias("avg_score"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
        F.count(F.when(F.col("score") == 0.0, F.lit(1))).alias("n_zero_score"),
    )


QUANTILE_ACCURACY = 10000


def score_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles and 95th percentile of confidence per sentiment
    (rank error at most 1/10,000 of the group)."""
    q = F.percentile_approx("score", [0.25, 0.5, 0.75, 0.95], QUANTILE_ACCURACY)
    agg = _valid(spark, tables_dir).groupBy(F.col("canonical").alias("sentiment")).agg(
        F.count(F.lit(1)).alias("n_results"), q.alias("q")
    )
    return agg.select(
        "sentiment",
        "n_results",
        *[F.col("q")[i].alias(name) for i, name in enumerate(["p25", "p50", "p75", "p95"])],
    )


def distinct_scored_ids_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Results per publication day and an HLL estimate of distinct ids (2% RSD)."""
    return _valid(spark, tables_dir).groupBy(F.to_date("published_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_results"),
        F.approx_count_distinct("id", 0.02).alias("approx_ids"),
    )


def hot_id_result_history(spark: SparkSession, tables_dir: str, message_id: int = HOT_ID) -> DataFrame:
    """Every valid result of one message id in order, marking the final one.

    The id may hold a large share of all results, so positions come from the
    distributed numbering (range partitions plus offsets), not a global window.
    """
    history = _valid(spark, tables_dir).filter(F.col("id") == F.lit(message_id)).select(
        *schemas.RECORD_ORDER, F.col("canonical").alias("sentiment"), "score"
    )
    numbered = assign_ids(history, schemas.RECORD_ORDER, 0, "position")
    last = numbered.agg(F.max("position")).collect()[0][0]
    return numbered.select(
        "partition_id",
        "record_offset",
        "published_at",
        "sentiment",
        "score",
        "position",
        (F.col("position") == F.lit(last)).alias("is_final"),
    )


def result_coverage_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ingestion day: stored messages, those with a valid result on the
    result topic, and those holding a result after the merge; a falling share
    points at lost events or a stalled scorer."""
    messages = read_table(spark, tables_dir, "messages")
    with_result = _valid(spark, tables_dir).select("id").distinct().withColumn("has_result", F.lit(True))
    merged = res.apply_results(messages, res.latest_results(_valid(spark, tables_dir)))
    flagged = merged.join(with_result, "id", "left")
    per_day = flagged.groupBy(F.to_date("ingested_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count("has_result").alias("n_with_result"),
        F.count("processed_data").alias("n_scored"),
    )
    return per_day.withColumn("coverage", F.col("n_with_result") / F.col("n_messages"))
