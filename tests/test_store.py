"""Ids, ingest and write-back against the append-only store."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from polarity import schemas
from polarity.plans.ingest import ingest_batch
from polarity.plans.write_back import write_back_batch
from polarity.sources.store import STORED_MESSAGE, MessageStore

T0 = dt.datetime(2026, 2, 1, 12, 0, 0)


def _requests(spark, rows):
    return spark.createDataFrame(rows, schemas.POST_REQUEST)


def test_ingest_validates_stores_and_is_idempotent(spark, tmp_path):
    store = MessageStore(spark, str(tmp_path / "store"))
    existing = spark.createDataFrame(
        [(5, ("old", "web"), None, T0)], schemas.MESSAGE
    )
    store.seed(existing)
    # Made-up requests: a retry, a duplicate delivery, null and blank texts.
    rows = [
        (1, T0, "hello there", None),
        (2, T0 + dt.timedelta(seconds=1), "hello there", " Web "),
        (2, T0 + dt.timedelta(seconds=1), "hello there", " Web "),
        (3, T0 - dt.timedelta(minutes=5), None, "api"),
        (4, T0, " \t　", "web"),
        (5, T0, " ", ""),
    ]
    out = ingest_batch(_requests(spark, rows), store, "ingest-1")
    got = sorted((r["seq"], r["id"], r["source"]) for r in out.collect())
    assert got == [(1, 6, "api"), (2, 8, " Web "), (5, 7, "")]
    again = ingest_batch(_requests(spark, rows), store, "ingest-1")
    assert sorted((r["seq"], r["id"]) for r in again.collect()) == [(1, 6), (2, 8), (5, 7)]
    assert store.stored_rows().count() == 4
    rejects = store.quarantined("rejected_requests", schemas.POST_REQUEST)
    assert sorted(r["seq"] for r in rejects.collect()) == [3, 4]
    # A later batch repeating seq 1 stores nothing new.
    later = ingest_batch(_requests(spark, rows[:1]), store, "ingest-2")
    assert later.count() == 0


def _result_records(spark, rows):
    out = []
    for part, offset, minute, payload in rows:
        out.append((part, offset, bytearray(payload.encode()), T0 + dt.timedelta(minutes=minute)))
    return spark.createDataFrame(out, schemas.RESULT_RECORD)


def test_write_back_last_result_wins_across_batches(spark, tmp_path):
    store = MessageStore(spark, str(tmp_path / "store"))
    store.seed(
        spark.createDataFrame(
            [(1, ("a", "web"), ("POSITIVE", 0.9), T0), (2, ("b", None), None, T0)], schemas.MESSAGE
        )
    )
    late = _result_records(spark, [(0, 1, 10, '{"tweetId":"1","sentiment":"Negative","score":0.6}')])
    early = _result_records(
        spark,
        [
            (1, 1, 5, '{"tweetId":"1","sentiment":"neutral","score":0.7}'),
            (1, 2, 6, '{"tweetId":"99","sentiment":"neutral","score":0.7}'),
            (1, 3, 7, '{"tweetId":"x1","sentiment":"neutral","score":0.7}'),
        ],
    )
    # The later result arrives in the first batch; the earlier one must not override it.
    write_back_batch(late, store, "results-1")
    write_back_batch(early, store, "results-2")
    write_back_batch(early, store, "results-2")
    current = {r["id"]: r["processed_data"] for r in store.messages().collect()}
    assert current[1] == ("NEGATIVE", 0.6)
    assert current[2] is None
    assert store.stored_rows().count() == 2
    orphans = spark.read.parquet(f"{store.quarantine_path('orphan_results')}").collect()
    invalid = spark.read.parquet(f"{store.quarantine_path('invalid_results')}").collect()
    assert [r["id"] for r in orphans] == [99]
    assert [r["reason"] for r in invalid] == ["bad_id"]


def test_write_back_creates_or_keeps_fields(spark):
    from polarity.operators.results import set_result

    df = spark.createDataFrame([(None,), (("OLD", 0.1),)], "p struct<sentiment:string,score:double>")
    got = [r[0] for r in df.select(set_result("p", F.lit("NEW"), F.lit(0.5))).collect()]
    assert got == [("NEW", 0.5), ("NEW", 0.5)]


def test_compaction_keeps_results_and_bounds_reads(spark, tmp_path):
    store = MessageStore(spark, str(tmp_path / "store"))
    store.seed(spark.createDataFrame([(i, (f"t{i}", "web"), None, T0) for i in range(1, 4)], schemas.MESSAGE))
    batches = [
        [(0, 1, 1, '{"tweetId":"1","sentiment":"Positive","score":0.9}')],
        [(0, 2, 2, '{"tweetId":"1","sentiment":"Negative","score":0.8}'),
         (0, 3, 3, '{"tweetId":"2","sentiment":"Neutral","score":0.7}')],
    ]
    for i, rows in enumerate(batches):
        write_back_batch(_result_records(spark, rows), store, f"results-{i}")
    before = sorted(tuple(r) for r in store.messages().collect())
    name = store.compact_results()
    assert sorted(tuple(r) for r in store.messages().collect()) == before
    later = [(1, 4, 0, '{"tweetId":"2","sentiment":"Positive","score":0.6}'),
             (1, 5, 9, '{"tweetId":"3","sentiment":"Negative","score":0.5}')]
    write_back_batch(_result_records(spark, later), store, "results-2")
    current = {r["id"]: r["processed_data"] for r in store.messages().collect()}
    # The minute-0 result is older than the compacted minute-3 result for id 2.
    assert current == {1: ("NEGATIVE", 0.8), 2: ("NEUTRAL", 0.7), 3: ("NEGATIVE", 0.5)}
    assert name == "compacted-000001"
    assert store._covered_batches() == ["results-0", "results-1"]
    assert store.compact_results() == "compacted-000002"
    assert store._covered_batches() == ["compacted-000001", "results-0", "results-1", "results-2"]
    assert {r["id"]: r["processed_data"] for r in store.messages().collect()} == current


def _files_read(df) -> set[str]:
    return {file.split("/part=")[1].split("/")[0] for file in df.inputFiles()}


def test_batches_read_only_the_files_they_touch(spark, tmp_path):
    store = MessageStore(spark, str(tmp_path / "store"))
    for batch in range(3):
        first = 10_000 * batch
        rows = [(first + at, T0 + dt.timedelta(seconds=first + at), "hello", None) for at in range(20)]
        ingest_batch(_requests(spark, rows), store, f"ingest-{batch}")
    ids = {row.part: row.id for row in store.stored_rows().groupBy("part").agg(F.max("id").alias("id")).collect()}
    assert ids == {"ingest-0": 20, "ingest-1": 40, "ingest-2": 60}
    store.append(
        spark.createDataFrame([(9_000_000, ("far", None), None, T0, None)], STORED_MESSAGE), "far"
    )
    late = spark.createDataFrame([(9_000_000,), (9_000_001,), (77_000_000,), (-(1 << 63),)], "id long")
    assert _files_read(store.near(late)) == {"far"}
    assert [row.id for row in store.find(late).collect()] == [9_000_000]
    repeated = spark.createDataFrame([(10_003,), (10_900,)], "seq long")
    assert _files_read(store.near(repeated, "request_seq")) == {"ingest-1"}
    assert [row.seq for row in store.already_stored(repeated).collect()] == [10_003]
    assert store.already_stored(repeated, excluding="ingest-1").count() == 0


def test_snapshot_is_looked_up_by_id_range(spark, tmp_path):
    """Made-up snapshot of successive ids in several files."""
    snapshot = str(tmp_path / "snapshot with space")
    rows = spark.range(0, 8192).selectExpr(
        "id", "struct(string(id) as text, null as source) as raw_data", "null as processed_data", "now() as ingested_at"
    )
    rows.select([F.col(f.name).cast(f.dataType) for f in schemas.MESSAGE.fields]).repartitionByRange(
        8, "id"
    ).write.parquet(snapshot)
    store = MessageStore(spark, str(tmp_path / "store"), snapshot=snapshot)
    near = store.near(spark.createDataFrame([(5000,)], "id long"))
    assert 1 <= len(near.inputFiles()) <= 3
    assert store.find(spark.createDataFrame([(5000,), (9000,)], "id long")).first().id == 5000


def test_open_payloads_keep_other_keys(spark, tmp_path):
    """Made-up payloads with keys that the merge does not own."""
    payloads = {1: '{"sentiment":"OLD","tags":{"n":9007199254740993,"x":null}}', 2: None, 3: '{"tags":[1,"a"]}'}
    rows = spark.createDataFrame([(key, ("t", None), T0, text) for key, text in payloads.items()],
                                 "id long, raw_data struct<text:string,source:string>, ingested_at timestamp_ntz, json string")
    store = MessageStore(spark, str(tmp_path / "store"), open_payloads=True)
    store.seed(rows.withColumn("processed_data", F.parse_json("json")))
    results = [(0, key, 1, f'{{"tweetId":"{key}","sentiment":"Positive","score":0.5}}') for key in (1, 2)]
    for _ in range(2):
        write_back_batch(_result_records(spark, results), store, "results-0")
        found = {row.id: row.json for row in store.messages().select("id", F.to_json("processed_data").alias("json")).collect()}
        assert {key: json.loads(text) for key, text in found.items()} == {
            1: {"sentiment": "POSITIVE", "score": 0.5, "tags": {"n": 9007199254740993, "x": None}},
            2: {"sentiment": "POSITIVE", "score": 0.5},
            3: {"tags": [1, "a"]},
        }
