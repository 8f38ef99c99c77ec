"""Physical plan shape: pruning, partial aggregation, bounded broadcasts, no Python."""

from __future__ import annotations

import contextlib
import io

import pytest

from polarity.plans import ingest, training, write_back


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_term_stats_prunes_and_aggregates_partially(spark, tables_tiny):
    plan = plan_of(training.term_document_stats(spark, tables_tiny))
    assert "ReadSchema: struct<sentiment:string,text:string>" in plan
    assert plan.count("HashAggregate (") >= 2
    assert "PythonEval" not in plan and "ArrowEval" not in plan


def test_latest_result_is_partial_before_shuffle(spark, tables_tiny):
    plan = plan_of(write_back.latest_result_per_message(spark, tables_tiny))
    tree = plan.split("\n\n")[0]
    aggregates = [line for line in tree.splitlines() if "Aggregate" in line]
    assert len(aggregates) >= 2
    assert "ReadSchema: struct<partition_id:int,record_offset:bigint,value:binary,published_at:timestamp_ntz>" in plan


def test_vocabulary_is_broadcast(spark, tables_tiny):
    plan = plan_of(training.term_frequency_vectors(spark, tables_tiny))
    assert "BroadcastHashJoin LeftSemi" in plan


def test_scoring_stays_in_the_jvm(spark, tables_tiny):
    plan = plan_of(training.predict_sentiment(spark, tables_tiny))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_nested_fields_are_pruned(spark, tables_tiny):
    plan = plan_of(ingest.export_flat_archive(spark, tables_tiny))
    assert "ReadSchema: struct<id:bigint,raw_data:struct<text:string,source:string>,ingested_at:timestamp_ntz>" in plan


@pytest.mark.parametrize("query", [write_back.result_label_conflicts])
def test_frequent_ids_are_aggregated_before_the_join(spark, tables_tiny, query):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        tree = plan_of(query(spark, tables_tiny)).split("\n\n")[0].splitlines()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    join = next(i for i, line in enumerate(tree) if "Join" in line)
    assert sum("Aggregate" in line for line in tree[join:]) >= 2


BATCH_QUERIES = [
    (module, name)
    for module in (training, ingest, write_back,)
    for name in dir(module)
    if not name.startswith("_")
    and callable(getattr(module, name))
    and getattr(getattr(module, name), "__module__", "") == module.__name__
    and list(getattr(getattr(module, name), "__code__").co_varnames[:2]) == ["spark", "tables_dir"]
    and name not in {"prepared_split", "training_docs", "trained_model", "vocabulary_frame", "hold_out_predictions", "merged_messages"}
]


@pytest.mark.parametrize("module,name", BATCH_QUERIES, ids=[n for _, n in BATCH_QUERIES])
def test_no_cartesian_products(spark, tables_tiny, module, name):
    plan = plan_of(getattr(module, name)(spark, tables_tiny))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    if name != "approx_term_topk":
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "MapInPandas" not in plan


def test_expensive_expressions_run_once(spark, tables_tiny):
    """Neither the filter on parsed results nor that on predictions computes them again."""
    plan = plan_of(write_back.match_results(spark, tables_tiny))
    assert plan.count("from_json(StructField(tweetId") <= 2 and plan.count("translate(") <= 2
    wrong = plan_of(training.misclassified_examples(spark, tables_tiny))
    filters = [part for part in wrong.split("\n\n") if ") Filter" in part.split("\n")[0]]
    assert filters and not any("regexp_replace(" in part for part in filters)


def test_validation_shuffles_no_texts(spark, tables_tiny):
    for job in (ingest.validate_post_requests, ingest.rejected_requests_by_reason, ingest.assign_message_ids):
        plan = plan_of(job(spark, tables_tiny))
        shuffles = [part for part in plan.split("\n\n") if ") Exchange" in part.split("\n")[0]]
        assert not any("text#" in part for part in shuffles), job.__name__
