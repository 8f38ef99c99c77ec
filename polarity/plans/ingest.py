"""Accepting submitted messages into the store and publishing their events.

``ingest_batch`` is the job itself: validate a batch of requests, quarantine
the rejects, number the accepted ones after the store's largest id, store them,
and only then publish one raw event per stored message. It is written once and
run both on a table (``ingest_post_requests``) and on each micro-batch of a
request stream. A batch owns its output folders, so rerunning or replaying it
rewrites the same ids and rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from polarity import schemas
from polarity.functions import epoch_seconds
from polarity.operators import submissions as sub
from polarity.sources.scratch import new_run_dir
from polarity.sources.store import MessageStore
from polarity.sources.tables import read_table, table_path
from polarity.sources.topics import FileTopic, keyed_records

REQUEST_ORDER = ["received_at", "seq"]
REJECTS = "rejected_requests"


def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sub.distinct_requests(read_table(spark, tables_dir, "post_requests"))


def _validated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request once, validated. Copies are equal, so the reason is found before they are
    dropped, and texts that nobody selects stay out of the shuffle."""
    return sub.distinct_requests(sub.validate_requests(read_table(spark, tables_dir, "post_requests")))


def ingest_batch(
    requests: DataFrame,
    store: MessageStore,
    batch: str,
    events: FileTopic | None = None,
) -> DataFrame:
    """Validate, store and publish one batch of requests; returns the stored rows
    as ``seq, id, text, source, ingested_at, event_timestamp``.

    Requests already stored by another batch (same ``seq``) are skipped, so a
    request delivered twice is stored once even across batches.
    """
    reqs = sub.distinct_requests(requests)
    reqs = reqs.join(store.already_stored(reqs, excluding=batch), "seq", "left_anti")
    # The validated batch feeds the quarantine and the numbering; compute it once.
    validated = sub.validate_requests(reqs).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        accepted, rejected = sub.split_requests(validated)
        store.quarantine(
            rejected.select(*schemas.POST_REQUEST.fieldNames(), "reason"), REJECTS, batch
        )
        start = store.max_id(excluding=batch)
        numbered = sub.assign_ids(accepted, REQUEST_ORDER, start)
        messages = sub.to_messages(numbered, keep=("id",))
        store.append(messages.withColumn("request_seq", F.col("seq")), batch, in_order=True)
    finally:
        validated.unpersist()

    stored = store.stored_rows().filter(F.col("part") == F.lit(batch))
    if events is not None:
        out = sub.to_raw_events(stored, keep=("ingested_at",))
        records = keyed_records(out, "tweetId", "value", "ingested_at", start_offset=start)
        events.publish(records, batch)
    return stored.select(
        F.col("request_seq").alias("seq"),
        "id",
        F.col("raw_data.text").alias("text"),
        F.col("raw_data.source").alias("source"),
        "ingested_at",
        epoch_seconds("ingested_at").alias("event_timestamp"),
    )


# ------------------------------------------------------------------ jobs


def ingest_post_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the submission log into a copy of the store and publish events."""
    run = new_run_dir(spark, "ingest")
    store = MessageStore(spark, f"{run}/store", snapshot=table_path(tables_dir, "messages"))
    events = FileTopic(spark, f"{run}/raw_events")
    return ingest_batch(read_table(spark, tables_dir, "post_requests"), store, "ingest-0", events)


def append_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The store after appending the accepted requests (run twice: idempotent)."""
    run = new_run_dir(spark, "append")
    store = MessageStore(spark, f"{run}/store", snapshot=table_path(tables_dir, "messages"))
    requests = read_table(spark, tables_dir, "post_requests")
    ingest_batch(requests, store, "ingest-0")
    ingest_batch(requests, store, "ingest-0")
    return store.stored_rows().select(*schemas.MESSAGE_COLUMNS)


def validate_post_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accept or reject each request (null or blank text); rejects are quarantined."""
    validated = _validated(spark, tables_dir)
    run = new_run_dir(spark, "validate")
    store = MessageStore(spark, f"{run}/store")
    _, rejected = sub.split_requests(validated)
    store.quarantine(rejected.select(*schemas.POST_REQUEST.fieldNames(), "reason"), REJECTS, "validate-0")
    return validated.select("seq", "accepted", "reason")


def default_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request's channel, a missing one defaulted to ``api``."""
    return _requests(spark, tables_dir).select(
        "seq", F.col("source").alias("source_given"), sub.default_source("source").alias("source")
    )


def build_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted requests in the stored message shape."""
    accepted, _ = sub.split_requests(_validated(spark, tables_dir))
    return sub.to_messages(accepted)


def assign_message_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New ids for accepted requests, continuing the store's ids in arrival order."""
    accepted, _ = sub.split_requests(_validated(spark, tables_dir))
    start = read_table(spark, tables_dir, "messages").agg(F.max("id")).collect()[0][0] or 0
    return sub.assign_ids(accepted.select("seq", "received_at"), REQUEST_ORDER, int(start))


def build_raw_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw event of every stored message."""
    return sub.to_raw_events(read_table(spark, tables_dir, "messages"))


def rejected_requests_by_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected requests per channel (as given) and reason."""
    _, rejected = sub.split_requests(_validated(spark, tables_dir))
    return rejected.groupBy("source", "reason").agg(F.count(F.lit(1)).alias("n_requests"))


def request_volume_by_source_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted and rejected requests per day and defaulted channel."""
    validated = _validated(spark, tables_dir)
    return validated.groupBy(
        F.to_date("received_at").alias("day"), sub.default_source("source").alias("source")
    ).agg(
        F.count(F.when(F.col("accepted"), F.lit(1))).alias("accepted"),
        F.count(F.when(~F.col("accepted"), F.lit(1))).alias("rejected"),
    )


def redelivered_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request log rows delivered more than once under the same ``seq``."""
    log = read_table(spark, tables_dir, "post_requests")
    return (
        log.groupBy("seq")
        .agg(F.count(F.lit(1)).alias("n_copies"))
        .filter(F.col("n_copies") > 1)
    )


FLAT_ARCHIVE_SOURCE = "kafka"


def to_flat_archive(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(archive rows, rows without text): the flat layout needs a text."""
    has_text = F.col("raw_data.text").isNotNull()
    archive = messages.filter(has_text).select(
        "id",
        F.col("raw_data.text").alias("tweet_text"),
        F.coalesce(F.col("raw_data.source"), F.lit(FLAT_ARCHIVE_SOURCE)).alias("source"),
        "ingested_at",
    )
    return archive, messages.filter(~has_text | F.col("raw_data").isNull())


def export_flat_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored messages in the flat archive layout; rows without text are reported."""
    archive, missing = to_flat_archive(read_table(spark, tables_dir, "messages"))
    store = MessageStore(spark, f"{new_run_dir(spark, 'archive')}/store")
    store.quarantine(missing.select("id", "ingested_at"), "messages_without_text", "export-0")
    return archive


def list_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored message, flattened for readers; values passed through."""
    return flatten_messages(read_table(spark, tables_dir, "messages"))


def flatten_messages(messages: DataFrame) -> DataFrame:
    """``id, text, source, sentiment, score, ingested_at`` of stored messages."""
    return messages.select(
        "id",
        F.col("raw_data.text").alias("text"),
        F.col("raw_data.source").alias("source"),
        F.col("processed_data.sentiment").alias("sentiment"),
        F.col("processed_data.score").alias("score"),
        "ingested_at",
    )
