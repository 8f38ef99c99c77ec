"""Cleaning, tokenising and stop words on literal rows."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import functions as F

from polarity.functions import ENGLISH_STOP_WORDS, clean_text, clean_text_steps, is_blank, java_trim
from polarity.operators.corpus import filtered_tokens

# (input, cleaned, tokens after stop-word removal); the texts are made up.
CLEANING_CASES = [
    ("@ann LOVE it!!! http://t.co/x #Win 100%", " love it win ", ["", "love", "win"]),
    ("I don't like it", "i dont like it", ["dont", "like"]),
    ("well-made,cheap", "wellmadecheap", ["wellmadecheap"]),
    ("mail bob@example.com now", "mail bobcom now", ["mail", "bobcom"]),
    ("Café déjà vu", "caf dj vu", ["caf", "dj", "vu"]),
    ("HTTPS://A.B/c ok", " ok", ["", "ok"]),
    ("www.example.com ok", "wwwexamplecom ok", ["wwwexamplecom", "ok"]),
    ("http alone", "http alone", ["http", "alone"]),
    ("12345", "", [""]),
    ("!!! ???", " ", []),
    ("a\u000bb\tc d", "a b cd", ["b", "cd"]),
    ("İstanbul K", "istanbul k", ["istanbul", "k"]),
]


def test_cleaning_and_stop_words(spark):
    rows = [(i, text) for i, (text, _, _) in enumerate(CLEANING_CASES)]
    df = spark.createDataFrame(rows, "id long, text string").withColumn(
        "cleaned_text", clean_text("text")
    )
    out = {r["id"]: r for r in filtered_tokens(df).collect()}
    for i, (text, cleaned, filtered) in enumerate(CLEANING_CASES):
        assert out[i]["cleaned_text"] == cleaned, text
        assert out[i]["filtered"] == filtered, text


def test_null_stays_null(spark):
    df = spark.createDataFrame([(None,)], "text string")
    steps = clean_text_steps("text")
    row = df.select(clean_text("text").alias("c"), *[c.alias(n) for n, c in steps.items()]).first()
    assert all(v is None for v in row)


def test_tokenizer_edges(spark):
    df = spark.createDataFrame([("",), (" ",), (" a b ",), ("a  b",)], "cleaned_text string")
    tokens = [r["tokens"] for r in filtered_tokens(df).collect()]
    assert tokens == [[""], [], ["", "a", "b"], ["a", "", "b"]]


def test_stop_word_list_is_sparks_default():
    assert list(ENGLISH_STOP_WORDS) == StopWordsRemover.loadDefaultStopWords("english")
    assert len(ENGLISH_STOP_WORDS) == 181
    assert {"not", "no", "nor", "don", "t"} <= set(ENGLISH_STOP_WORDS)
    assert "dont" not in ENGLISH_STOP_WORDS


def test_blank_follows_java_whitespace(spark):
    cases = [
        ("", True),
        (" \t\n", True),
        (" 　\u001c", True),
        (" ", False),
        (" ", False),
        ("a", False),
        (" x ", False),
    ]
    df = spark.createDataFrame(cases, "text string, expected boolean")
    for row in df.select(is_blank("text").alias("got"), "expected").collect():
        assert row["got"] == row["expected"]


def test_java_trim(spark):
    df = spark.createDataFrame([("\t Neutral \n",), (" x ",), ("",)], "s string")
    assert [r[0] for r in df.select(java_trim("s")).collect()] == ["Neutral", " x ", ""]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(min_size=0, max_size=40), min_size=1, max_size=20))
def test_cleaning_laws(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    for r in df.select(clean_text("text").alias("once")).collect():
        assert set(r["once"]) <= set("abcdefghijklmnopqrstuvwxyz ")
        assert "  " not in r["once"]


@pytest.mark.parametrize("text", ["Hello WORLD", "ÀB", "MiXeD CaSe http://X.Y"])
def test_case_does_not_matter(spark, text):
    df = spark.createDataFrame([(text,)], "text string")
    row = df.select(clean_text("text").alias("a"), clean_text(F.lower("text")).alias("b")).first()
    assert row["a"] == row["b"]


PIECES = [" ", "\t", "\n", "\u000b", "\f", "\r", "a", "b", "s", "A", "'", "İ", "don't", "the", "Not"]
WHITESPACE_HEAVY = st.lists(st.sampled_from(PIECES), max_size=12).map("".join)


@settings(max_examples=60, deadline=None)
@given(st.lists(WHITESPACE_HEAVY, min_size=1, max_size=25))
def test_tokens_match_mllib_stages(spark, texts):
    from pyspark.ml.feature import Tokenizer

    df = spark.createDataFrame([(t,) for t in texts], "cleaned_text string")
    mllib = StopWordsRemover(inputCol="ml_tokens", outputCol="ml_filtered").transform(
        Tokenizer(inputCol="cleaned_text", outputCol="ml_tokens").transform(df)
    )
    for r in filtered_tokens(mllib).collect():
        assert r["tokens"] == r["ml_tokens"], r["cleaned_text"]
        assert r["filtered"] == r["ml_filtered"], r["cleaned_text"]


def test_tokens_are_null_safe(spark):
    df = spark.createDataFrame([(None,)], "cleaned_text string")
    row = filtered_tokens(df).first()
    assert row["tokens"] is None and row["filtered"] is None
