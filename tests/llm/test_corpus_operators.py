"""Corpus operators against plain versions of them, on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import os
import random
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

from polarity.llm import (
    compression_language,
    hash_forest,
    importance,
    neighbour_graph,
    packing,
    prefix_encoding,
    similarity_join,
    subword_toxicity,
    token_attribution,
)
from polarity.llm.encoding import SPLIT_PATTERN, pack, parse_ranks
from polarity.llm.workspace import Workspace, tokenizer_file

DOCS = "doc_id long, text string, kept string, score string"
#: Invented texts: empty, blank, without letters, odd spaces, very long, and plain ones.
ODD = [None, "", " ", "12 !?", "a  b\n\n c\t", "naïve 漢字 🙂 it's", "word " * 5000, "the cat sat on the mat"]


@pytest.fixture(scope="module")
def odd(spark):
    """Odd texts with a repeated row, a null id, and columns named like results."""
    rows = [(at, text, "x", "y") for at, text in enumerate(ODD)]
    return spark.createDataFrame([*rows, rows[-1], (None, "no id", "x", "y")], DOCS)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def words(seed: int, number: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice("abcdefghij") for _ in range(5)) for _ in range(number)]


def test_packing_holds_every_id_once(odd, none):
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    rows = packing.pack_documents(odd, ranks, capacity=64).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for at, text in enumerate(ODD[:-1]):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        own = sorted((row for row in rows if row.doc_id == at), key=lambda row: row.start)
        assert [row.start for row in own] == list(np.cumsum([0, *(row.length for row in own[:-1])]))
        assert sum(row.length for row in own) == len(ids) == own[0].doc_tokens
        for row in own:
            assert row.ids_crc32 == zlib.crc32(pack(ids[row.start : row.start + row.length]))
    filled: dict[int, int] = {}
    for row in sorted(rows, key=lambda row: (row.sequence_id, row.offset)):
        assert row.offset == filled.get(row.sequence_id, 0)
        filled[row.sequence_id] = row.offset + row.length
    assert max(filled.values()) <= 64
    assert packing.pack_documents(none, ranks).count() == 0


def test_shortest_pack_first_places_every_length():
    histogram = {700: 5, 300: 9, 24: 40, 1: 3000}
    patterns = packing.shortest_pack_first(histogram, 1024)
    placed = {length: sum(n * own.count(length) for n, own in patterns) for length in histogram}
    assert placed == histogram
    assert all(sum(own) <= 1024 for _, own in patterns)


def test_prefix_encoding_equals_the_library_and_decodes(odd, none):
    file = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    plain = tiktoken.Encoding(
        "plain", pat_str=SPLIT_PATTERN, mergeable_ranks=parse_ranks(file), special_tokens={}
    )
    encoded = prefix_encoding.encode_texts(odd, file)
    decoded = prefix_encoding.decode_texts(encoded, file).collect()
    assert len(decoded) == len(ODD) + 2
    for row in decoded:
        text = "no id" if row.doc_id is None else ODD[row.doc_id] or ""
        assert bytes(row.ids) == pack(plain.encode_ordinary(text))
        assert hashlib.sha256(row.decoded).digest() == hashlib.sha256(text.encode()).digest()
    assert prefix_encoding.encode_texts(none, file).count() == 0


def test_prefix_table_survives_edits():
    encoder = prefix_encoding.PrefixEncoder(parse_ranks(tokenizer_file("byte_bpe_50k.tiktoken")))
    rng = random.Random(1)
    for _ in range(200):
        data = "".join(rng.choice("abthe onsié") for _ in range(120)).encode()
        start = rng.randrange(len(data))
        table, changed = encoder.edit(encoder.extend([], data), data, start, start + 2, b"the")
        assert table == encoder.extend([], changed)


@pytest.mark.parametrize("rule", token_attribution.RULES)
def test_section_tokens_add_up(odd, rule):
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    sums = token_attribution.section_tokens(odd, ranks, rule=rule).groupBy("doc_id").sum("tokens")
    plain = tiktoken.Encoding(
        "plain", pat_str=SPLIT_PATTERN, mergeable_ranks=parse_ranks(ranks), special_tokens={}
    )
    found = {row[0]: row[1] for row in sums.collect()}
    for at, text in enumerate(ODD[:-1]):
        assert math.isclose(found[at], len(plain.encode_ordinary(text or "")))


def test_attribution_rules():
    token_ends, section_ends = np.array([2, 6, 7]), np.array([3, 7])
    found = {rule: token_attribution.attribute(token_ends, section_ends, rule).tolist() for rule in token_attribution.RULES}
    assert found == {"first": [2, 1], "most": [1, 2], "split": [1.25, 1.75]}


def test_language_by_compression(spark, odd, none):
    vocabulary = {"aa": words(1, 60), "bb": words(2, 60)}
    rng = random.Random(0)
    text = lambda own: " ".join(rng.choice(vocabulary[own]) for _ in range(40))
    examples = [(at, text(own), own) for at, own in enumerate(["aa", "bb"] * 20)]
    learned = compression_language.fit_dictionaries(
        spark.createDataFrame(examples, "doc_id long, text string, label string")
    )
    asked = [(at, text(own)) for at, own in enumerate(["aa", "bb"] * 20)]
    found = compression_language.identify_languages(
        spark.createDataFrame(asked, "doc_id long, text string"), learned
    ).collect()
    assert all(row.language == ["aa", "bb"][row.doc_id % 2] for row in found)
    strange = {row.doc_id: row.language for row in compression_language.identify_languages(odd, learned).collect()}
    assert [strange[at] for at in range(4)] == ["und"] * 4
    assert compression_language.identify_languages(none, learned).count() == 0


def test_importance_sample(spark, odd):
    good, bad = words(3, 50), words(4, 50)
    rng = random.Random(0)
    text = lambda own: " ".join(rng.choice(own) for _ in range(60))
    docs = spark.createDataFrame(
        [(at, text(good if at % 2 else bad)) for at in range(80)], "doc_id long, text string"
    )
    target = spark.createDataFrame([(text(good),) for _ in range(40)], "text string")
    chosen = importance.resample(docs, target, k=40).where("selected").collect()
    assert {row.doc_id % 2 for row in chosen} == {1}
    assert len(chosen) == 40
    assert importance.resample(odd, target).count() == len(ODD) + 2
    values = spark.range(5000).selectExpr("cast(id % 1000 as double) value")
    assert importance.kth_largest(values, "value", 7, few=100) == 998.0


def test_toxicity_knows_unseen_spellings():
    rng = random.Random(0)
    plain = words(5, 300)
    make = lambda extra: " ".join(rng.sample(plain + extra, 40) + extra[:1])
    texts = [make([f"zorgle{rng.choice(plain)[:2]}"] if at % 2 else []) for at in range(400)]
    model = subword_toxicity.fit(pa.array(texts), np.arange(400) % 2)
    unseen = [make([f"zorgle{at}xy"] if at % 2 else []) for at in range(200)]
    right = (model.scores(pa.array(unseen)) >= 0.5) == (np.arange(200) % 2 == 1)
    assert right.mean() >= 0.9
    assert np.isfinite(model.scores(pa.array([None, "", "a", "x" * 5000]))).all()


def similar(a: str, b: str, size: int) -> bool:
    sets = []
    for text in (a, b):
        own = text.lower().split()
        runs = [tuple(own[at : at + size]) for at in range(max(1, len(own) - size + 1))]
        sets.append(set(runs) if own else set())
    return bool(sets[0] and sets[1]) and 100 * len(sets[0] & sets[1]) >= 80 * len(sets[0] | sets[1])


def lowest(links: list[tuple[int, int]], nodes: int) -> list[int]:
    found = list(range(nodes))
    for _ in range(nodes):
        for a, b in links:
            found[a] = found[b] = min(found[a], found[b])
    return found


def test_near_duplicates_equal_all_pairs(spark, odd, none):
    rng = random.Random(0)
    texts = []
    for seed in range(12):
        base = words(seed, 60)
        for edits in range(5):
            own = list(base)
            for _ in range(edits):
                own[rng.randrange(60)] = "changed"
            texts.append(" ".join(own))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = similarity_join.group_near_duplicates(docs, size=2).orderBy("doc_id").collect()
    links = [(a, b) for a, b in combinations(range(len(texts)), 2) if similar(texts[a], texts[b], 2)]
    assert [row.component_id for row in found] == lowest(links, len(texts))
    strange = similarity_join.group_near_duplicates(odd).collect()
    assert len(strange) == len(ODD) + 2
    assert all(row.component_id == row.doc_id for row in strange)
    assert similarity_join.group_near_duplicates(none).count() == 0


def test_all_likely_pairs_between_groups_are_candidates(spark):
    signature = similarity_join.signature(np.arange(1, 100, dtype=np.uint64) << np.uint64(32)).tobytes()
    rows = [(at, at // 2, bytearray(signature)) for at in range(80)]
    nodes = spark.createDataFrame(rows, "node long, component long, signature binary")
    trees = similarity_join.tree_count(0.8, 0.99)
    met = similarity_join.candidate_links(Workspace(spark, "test"), nodes, 0.8, range(trees)).collect()
    places = {}
    for row in met:
        places.setdefault(row.path, []).append((row.node, row.component))
    pairs = {(a, b) for own in places.values() for (a, of_a), (b, of_b) in combinations(sorted(own), 2) if of_a != of_b}
    assert pairs == {(a, b) for a, b in combinations(range(80), 2) if a // 2 != b // 2}
    assert len(met) == 80 * trees  # a row for each document, not for each pair


def test_similar_sets_equal_plain_counts():
    rng = np.random.default_rng(0)
    sets = [np.unique(rng.integers(0, 2**63, 3000, np.uint64)) for _ in range(3)]
    sets += [np.unique(np.concatenate([own[: rng.integers(2600, 3000)], sets[2][:20]])) for own in sets for _ in range(6)]
    sets += [sets[0][:1], sets[1][:1]]
    expected = [[100 * len(np.intersect1d(a, b)) >= 80 * len(np.union1d(a, b)) for b in sets] for a in sets]
    assert similarity_join.similar_sets(sets, 80).tolist() == expected
    assert similarity_join.similar_sets([sets[0], sets[1]], 80).tolist() == [[True, False], [False, True]]


VECTORS = "vec_id long, embedding array<float>, label int"


def vectors() -> list[tuple]:
    rng = np.random.default_rng(0)
    rows = rng.normal(size=(120, 16))
    rows[60:80] = rows[0] + rng.normal(scale=0.05, size=(20, 16))
    found = [(at, [float(x) for x in np.float32(row)], at % 2) for at, row in enumerate(rows)]
    strange = [None, [0.0] * 16, [math.nan] * 16, [None] * 16]
    return found + [(200 + at, row, 0) for at, row in enumerate(strange)]


def test_nearest_vectors(spark):
    data = vectors()
    table = spark.createDataFrame(data, VECTORS)
    found = hash_forest.nearest(table, table.where("vec_id % 20 = 0"), k=5).collect()
    rows = np.array([row for _, row, _ in data[:120]])
    hits = 0
    for query in range(0, 120, 20):
        scores = rows @ rows[query]
        scores[query] = -np.inf
        own = [row.vec_id for row in sorted(found, key=lambda row: row["rank"]) if row.query_id == query]
        hits += len(set(own) & set(np.argsort(-scores)[:5].tolist()))
    assert hits >= 0.9 * 30
    assert {row.query_id for row in found} == set(range(0, 120, 20))


def test_duplicate_vectors_equal_all_pairs(spark):
    data = vectors()
    found = neighbour_graph.group_vectors(spark.createDataFrame(data, VECTORS)).orderBy("vec_id").collect()
    rows = np.array([row for _, row, _ in data[:120]])
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    close = rows @ rows.T >= 0.93
    links = [(a, b) for a, b in combinations(range(120), 2) if close[a, b] and a % 2 == b % 2]
    assert [row.component_id for row in found[:120]] == lowest(links, 120)
    assert [row.n_links for row in found[:120]] == [sum(at in link for link in links) for at in range(120)]
    assert all(row.n_links == 0 and row.kept for row in found[120:])


def test_large_groups_of_vectors_keep_links_to_each_other(spark):
    basis = np.eye(64)
    centres = [basis[0], 0.96 * basis[0] + 0.28 * basis[1]]
    rows = [math.sqrt(0.99) * centres[at % 2] + 0.1 * basis[at + 2] for at in range(40)]
    data = [(at, row.tolist(), 0) for at, row in enumerate(rows)]
    found = neighbour_graph.group_vectors(spark.createDataFrame(data, VECTORS)).collect()
    assert {(row.component_id, row.n_links) for row in found} == {(0, 39)}


def test_single_pairs_are_found_in_a_large_label(spark, monkeypatch):
    # Small windows and blocks make the label as large for the method as a real one.
    monkeypatch.setattr(neighbour_graph, "WINDOW", 8)
    monkeypatch.setattr(neighbour_graph, "BLOCK", 40)
    rng = np.random.default_rng(0)
    rows = rng.normal(size=(1500, 64))
    rows = np.concatenate([rows, rows + rng.normal(scale=0.34, size=rows.shape)])
    data = [(at, row.tolist(), 0) for at, row in enumerate(rows)]
    found = neighbour_graph.group_vectors(spark.createDataFrame(data, VECTORS)).collect()
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    close = np.flatnonzero((rows[:1500] * rows[1500:]).sum(1) >= 0.93)
    linked = {row.vec_id for row in found if row.n_links}
    assert len(close) > 1000
    assert len(linked & set(close.tolist())) >= 0.99 * len(close)


def test_large_ids_survive_beside_null_ones(spark):
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    rows = spark.createDataFrame([(2**53 + 1, "a b", "", ""), (None, "a", "", "")], DOCS).coalesce(1)
    assert {row.doc_id for row in token_attribution.section_tokens(rows, ranks).collect()} == {2**53 + 1, None}


def test_only_letters_tell_a_language():
    assert compression_language.words_only("½ ² ① Ⅷ 12_3 !") == b""
    assert compression_language.words_only("Ça va² 漢字") == "ça va 漢字".encode()
