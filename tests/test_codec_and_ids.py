"""Event decoding, result encoding, id parsing, label mapping and times."""

from __future__ import annotations

import pytest

from polarity.functions import is_json_object

import datetime as dt
import json

from pyspark.sql import functions as F

from polarity import schemas
from polarity.functions import canonical_sentiment, epoch_seconds, hour_start, parse_message_id
from polarity.operators.results import classify_results

# Payloads are made up for the test.
RAW_CASES = [
    ('{"tweetId":1,"text":"x","timestamp":5}', ("1", "x", 5), True),
    ('{"tweetId":"1","text":"x","timestamp":"5"}', ("1", "x", None), True),
    ('{"tweetId":"1"}', ("1", None, None), True),
    ('{"TWEETID":"1","text":"x","extra":1}', (None, "x", None), True),
    ("not json", (None, None, None), False),
    ("", (None, None, None), False),
    ("[1,2,3]", (None, None, None), False),
    ("null", (None, None, None), False),
    ('{"tweetId":"1"} xx', (None, None, None), False),
    (None, (None, None, None), False),
]


def _records(spark, payloads, schema=schemas.RAW_RECORD):
    rows = []
    for i, p in enumerate(payloads):
        value = None if p is None else bytearray(p.encode("utf-8"))
        if "key" in schema.fieldNames():
            rows.append((0, i, None, value, dt.datetime(2026, 1, 5, 0, 0, i)))
        else:
            rows.append((0, i, value, dt.datetime(2026, 1, 5, 0, 0, i)))
    return spark.createDataFrame(rows, schema)


def test_result_classification(spark):
    payloads = [
        '{"tweetId":"12","sentiment":" negative ","score":0.5}',
        '{"tweetId":"+12","sentiment":"Irrelevant"}',
        '{"tweetId":"１２","sentiment":null,"score":null}',
        '{"tweetId":" 12 ","sentiment":"Positive","score":0.9}',
        '{"tweetId":"9223372036854775808","sentiment":"x","score":0.9}',
        '{"tweetId":null,"sentiment":"x","score":0.9}',
        "garbage{",
        "",
    ]
    out = classify_results(_records(spark, payloads, schemas.RESULT_RECORD)).orderBy("record_offset").collect()
    got = [(r["id"], r["canonical"], r["score"], r["reason"]) for r in out]
    assert got[0] == (12, "NEGATIVE", 0.5, None)
    assert got[1] == (12, "NEUTRAL", 0.0, None)
    assert got[2] == (12, "UNKNOWN", 0.0, None)
    assert got[3][3] == "bad_id"
    assert got[4][3] == "bad_id"
    assert got[5][3] == "bad_id"
    assert got[6][3] == "bad_payload"
    assert got[7][3] == "bad_payload"


def test_parse_message_id(spark):
    cases = [
        ("12", 12),
        ("+12", 12),
        ("012", 12),
        ("-7", -7),
        ("１２", 12),
        ("٣", 3),
        (" 12 ", None),
        ("12.0", None),
        ("x12", None),
        ("12\n", None),
        ("", None),
        ("+", None),
        (None, None),
        ("9223372036854775807", 9223372036854775807),
        ("9223372036854775808", None),
        ("-9223372036854775808", -9223372036854775808),
    ]
    df = spark.createDataFrame(cases, "s string, expected long")
    for r in df.select("s", parse_message_id("s").alias("got"), "expected").collect():
        assert r["got"] == r["expected"], r["s"]


def test_canonical_sentiment(spark):
    cases = [
        ("Positive", "POSITIVE"),
        (" negative ", "NEGATIVE"),
        ("neutral", "NEUTRAL"),
        ("Irrelevant", "NEUTRAL"),
        ("irrelevant", "NEUTRAL"),
        ("IRRELEVANT", "IRRELEVANT"),
        (None, "UNKNOWN"),
        ("", ""),
        ("mixed", "MIXED"),
        ("Neutral\t", "NEUTRAL"),
        (" Positive", " POSITIVE"),
        ("straße", "STRASSE"),
    ]
    df = spark.createDataFrame(cases, "s string, expected string")
    for r in df.select("s", canonical_sentiment("s").alias("got"), "expected").collect():
        assert r["got"] == r["expected"], r["s"]


def test_epoch_seconds_and_hours(spark):
    rows = [(dt.datetime(2026, 1, 5, 10, 0, 0, 700000),), (dt.datetime(1969, 12, 31, 23, 59, 59, 500000),)]
    df = spark.createDataFrame(rows, "t timestamp_ntz")
    got = df.select(epoch_seconds("t").alias("s"), hour_start("t").alias("h")).collect()
    assert got[0]["s"] == 1767607200
    assert got[1]["s"] == -1
    assert got[0]["h"] == dt.datetime(2026, 1, 5, 10, 0)
    assert got[1]["h"] == dt.datetime(1969, 12, 31, 23, 0)


def test_session_time_zone_does_not_matter(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 1, 5, 10, 0, 0),)], "t timestamp_ntz")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert df.select(epoch_seconds("t")).first()[0] == 1767607200
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_encoded_results_omit_nulls_and_round_trip(spark):
    df = spark.createDataFrame(
        [("1", "Positive", 0.25), (None, "x\u000b\"y", 1.0), ("2", None, None)],
        "tweetId string, sentiment string, score double",
    )
    from polarity.functions import RESULT_EVENT_SCHEMA, encode_json

    enc = df.select(encode_json("tweetId", "sentiment", "score").alias("v"))
    values = [r["v"] for r in enc.collect()]
    assert json.loads(values[0]) == {"tweetId": "1", "sentiment": "Positive", "score": 0.25}
    assert "tweetId" not in json.loads(values[1])
    assert json.loads(values[2]) == {"tweetId": "2"}
    back = enc.select(F.from_json("v", RESULT_EVENT_SCHEMA).alias("d")).select("d.*").collect()
    assert [tuple(r) for r in back] == [tuple(r) for r in df.collect()]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ('{"tweetId":"1"}', True),
        (' {} ', True),
        ('{"a":1}{"b":2}', False),
        ('{"a":1},{"b":2}', False),
        ('{"a":1} junk}', False),
        ('{"tweetId":"1"}] junk', False),
        ('{"tweetId":"1"}],[{', False),
        ('{"tweetId":"1"},"x":{', False),
        ('{"tweetId":"1"}}', False),
        ('{"tweetId":"1","tweetId":"2"}', True),
        ('{"x":{"a":1,"a":2},"text":"don\'t ] } ["}', True),
        ('{"score":NaN}', False),
        ('{"a":1,}', False),
        ('{"a":"line\nbreak"}', False),
        ("{'tweetId':'1'}", False),
        ("[1]", False),
        ("null", False),
        ("", False),
        (None, None),
    ],
)
def test_only_a_single_json_object_counts(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(is_json_object("t")).first()[0] is expected
