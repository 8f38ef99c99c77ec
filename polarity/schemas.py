"""Schemas of every input and stored table, declared up front (no inference)."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Labelled corpus: the headerless four-column CSV, named by position.
LABELED = StructType(
    [
        StructField("id", LongType()),
        StructField("entity", StringType()),
        StructField("sentiment", StringType()),
        StructField("text", StringType()),
    ]
)

# One submitted request body with its arrival order and time.
POST_REQUEST = StructType(
    [
        StructField("seq", LongType()),
        StructField("received_at", TimestampNTZType()),
        StructField("text", StringType()),
        StructField("source", StringType()),
    ]
)

RAW_DATA = StructType([StructField("text", StringType()), StructField("source", StringType())])
PROCESSED_DATA = StructType(
    [StructField("sentiment", StringType()), StructField("score", DoubleType())]
)

# A stored message: raw payload as accepted, last result merged in.
MESSAGE = StructType(
    [
        StructField("id", LongType()),
        StructField("raw_data", RAW_DATA),
        StructField("processed_data", PROCESSED_DATA),
        StructField("ingested_at", TimestampNTZType()),
    ]
)
MESSAGE_COLUMNS = [f.name for f in MESSAGE.fields]

# A record of the raw event topic (keyed by message id).
RAW_RECORD = StructType(
    [
        StructField("partition_id", IntegerType()),
        StructField("record_offset", LongType()),
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("published_at", TimestampNTZType()),
    ]
)

# A record of the result topic (unkeyed).
RESULT_RECORD = StructType(
    [
        StructField("partition_id", IntegerType()),
        StructField("record_offset", LongType()),
        StructField("value", BinaryType()),
        StructField("published_at", TimestampNTZType()),
    ]
)

# The flat archive layout of a stored message.
FLAT_ARCHIVE = StructType(
    [
        StructField("id", LongType()),
        StructField("tweet_text", StringType()),
        StructField("source", StringType()),
        StructField("ingested_at", TimestampNTZType()),
    ]
)

# Total order of records on a topic: later means greater.
RECORD_ORDER = ["published_at", "partition_id", "record_offset"]
