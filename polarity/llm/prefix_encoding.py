"""Byte-level BPE encoding by dynamic programming over prefixes.

Every prefix of a byte string has one valid encoding, and the last token of that
encoding decides it: the rest is the encoding of a shorter prefix. The table of
last tokens therefore holds the encodings of all prefixes. Appending bytes only
adds entries, and after an edit the table is rebuilt only until its entries agree
with the old ones again.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polarity.llm.encoding import SPLIT_PATTERN, WIDE_SPACE, pack, parse_ranks
from polarity.llm.workspace import read, slices, tokenizer_file

#: Pairs of tokens, and chunks of text, whose answers a worker process remembers.
_REMEMBERED_PAIRS, _REMEMBERED_CHUNKS = 1_000_000, 500_000


class PrefixEncoder:
    """Encodes byte strings by a vocabulary of token bytes and ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        self._halves: dict[int, tuple[int, int] | None] = {}
        self._pairs: dict[int, bool] = {}

    def halves(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes ``token``; None for a single byte, and
        for a token that merging never reaches."""
        if token not in self._halves:
            parts = [bytes([byte]) for byte in self.tokens[token]]
            while len(parts) > 2:
                merged = [self.ranks.get(a + b, inf) for a, b in zip(parts, parts[1:], strict=False)]
                at = merged.index(min(merged))
                if merged[at] == inf:
                    break
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
            self._halves[token] = (
                (self.ranks[parts[0]], self.ranks[parts[1]]) if len(parts) == 2 else None
            )
        return self._halves[token]

    def _edge(self, token: int, side: int) -> Iterator[tuple[bytes, float]]:
        """The tokens that ever stood at one end of ``token`` (0: left, 1: right), each
        with the rank of the merge that used it up."""
        until = inf
        while True:
            yield self.tokens[token], until
            halves = self.halves(token)
            if halves is None:
                return
            until, token = token, halves[side]

    def fits(self, left: int, right: int) -> bool:
        """Whether ``left`` (-1: the start) followed by ``right`` stays these two tokens:
        no merge across their border comes before the merges that build them."""
        if left < 0 or len(self.tokens[right]) > 1 and self.halves(right) is None:
            return len(self.tokens[right]) == 1 or self.halves(right) is not None
        ends = list(self._edge(right, 0))
        return not any(
            (rank := self.ranks.get(a + b, inf)) < a_until and rank <= b_until and rank < inf
            for a, a_until in self._edge(left, 1)
            for b, b_until in ends
        )

    def extend(self, last: list[int], data: bytes, stop: int | None = None) -> list[int]:
        """Add the last token of each longer prefix of ``data``, up to ``stop`` bytes."""
        get, pairs, longest = self.ranks.get, self._pairs, self.longest
        for end in range(len(last) + 1, (len(data) if stop is None else stop) + 1):
            for start in range(end - longest if end > longest else 0, end):
                token = get(data[start:end])
                if token is None:
                    continue
                pair = (last[start - 1] if start else -1) << 32 | token
                fits = pairs.get(pair)
                if fits is None:
                    if len(pairs) >= _REMEMBERED_PAIRS:
                        pairs.clear()
                    fits = pairs[pair] = self.fits(last[start - 1] if start else -1, token)
                if fits:
                    last.append(token)
                    break
        return last

    def edit(
        self, last: list[int], data: bytes, start: int, end: int, new: bytes
    ) -> tuple[list[int], bytes]:
        """The table and bytes after ``data[start:end]`` became ``new``.

        An entry depends on the entries and bytes of one longest token before it, so
        once that many agree with the old table, the rest of it still holds.
        """
        changed = data[:start] + new + data[end:]
        table, shift, agreed = last[:start], len(new) - (end - start), 0
        while len(table) < len(changed) and agreed < self.longest:
            self.extend(table, changed, len(table) + 1)
            old = len(table) - 1 - shift
            same = len(table) > start + len(new) and last[old] == table[-1]
            agreed = agreed + 1 if same else 0
        return table + last[len(table) - shift :], changed

    def tokens_of(self, last: list[int]) -> list[int]:
        """The encoding that a table of last tokens holds for its whole string."""
        found, end = [], len(last)
        while end:
            found.append(last[end - 1])
            end -= len(self.tokens[found[-1]])
        return found[::-1]

    def encode(self, strings: set[bytes]) -> dict[bytes, list[int]]:
        """The encoding of each string. In sorted order, a string starts with the
        table of the prefix that it shares with the one before it."""
        found, last, before = {}, [], b""
        for data in sorted(strings):
            whole = self.ranks.get(data)
            if whole is not None:
                found[data] = [whole]
                continue
            shared = next(
                (at for at, (a, b) in enumerate(zip(before, data, strict=False)) if a != b),
                min(len(before), len(data)),
            )
            last, before = self.extend(last[:shared], data), data
            found[data] = self.tokens_of(last)
        return found


class TextEncoder:
    """Encodes columns of texts by distinct chunks.

    The split pattern never lets a token cross from a visible character into a space
    after it, so a text can be cut before each such space and the chunks be encoded
    on their own. The latest chunks are remembered.
    """

    def __init__(self, encoder: PrefixEncoder):
        self.encoder, self.split, self.known = encoder, regex.compile(SPLIT_PATTERN).findall, {}

    def encode(self, strings: list[str]) -> list[bytes]:
        """The packed ids of each string."""
        new = {string for string in strings if string not in self.known}
        if len(self.known) + len(new) > _REMEMBERED_CHUNKS:
            self.known, new = {}, set(strings)
        pieces = {
            string: [string] if string[1:].isalpha() and string[0] == " " else self.split(string)
            for string in new
        }
        ids = self.encoder.encode({piece.encode() for own in pieces.values() for piece in own})
        for string, own in pieces.items():
            self.known[string] = pack([token for piece in own for token in ids[piece.encode()]])
        return [self.known[string] for string in strings]

    def __call__(self, texts: pa.Array) -> list[bytes]:
        """The packed ids of each text; none for a null text."""
        texts = pc.fill_null(texts, "")
        wide = pc.match_substring_regex(texts, WIDE_SPACE)
        split = pc.split_pattern(pc.if_else(wide, "", texts), " ")
        chunks, bounds = split.flatten().dictionary_encode(), split.offsets.to_numpy()
        bounds = bounds - bounds[0]
        places = chunks.indices.to_numpy().astype(np.int64)
        first = chunks.dictionary.take(pa.array(places[bounds[:-1]])).to_pylist()
        places[bounds[:-1]] = len(chunks.dictionary) + np.arange(len(texts))
        after_space = [" " + chunk for chunk in chunks.dictionary.to_pylist()]
        ids = pa.array(self.encode(after_space + first), pa.large_binary())
        _, ends, data = ids.take(pa.array(places)).buffers()
        cuts = np.frombuffer(ends, np.int64)[bounds].tolist()
        found = [data[a:b].to_pybytes() for a, b in zip(cuts, cuts[1:], strict=False)]
        rows = np.flatnonzero(wide.to_numpy(zero_copy_only=False))
        for row, other in zip(rows, self.encode(texts.take(pa.array(rows)).to_pylist()), strict=True):
            found[row] = other
        return found


@lru_cache(maxsize=2)
def _codec(file: bytes) -> tuple[TextEncoder, dict[int, bytes]]:
    encoder = PrefixEncoder(parse_ranks(file))
    return TextEncoder(encoder), encoder.tokens


def encode_texts(docs: DataFrame, ranks: bytes) -> DataFrame:
    """``doc_id`` and ``ids`` of every text: the token ids as little-endian unsigned
    32-bit integers. Null and empty texts have no ids; repeated rows stay; other
    columns are ignored."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text_ids, _ = _codec(ranks)
        for batch in slices(batches):
            ids = pa.array(text_ids(batch.column(1)), pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), ids], ["doc_id", "ids"])

    columns = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return columns.mapInArrow(encode, "doc_id long, ids binary")


def decode_texts(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """``encoded`` (doc_id, ids) with ``decoded``, the bytes that the ids stand for."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, tokens = _codec(ranks)
        for batch in slices(batches):
            decoded = [
                b"".join(map(tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))
                for ids in batch.column(1).to_pylist()
            ]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(decoded, pa.binary())], ["doc_id", "ids", "decoded"]
            )

    return encoded.select("doc_id", "ids").mapInArrow(
        decode, "doc_id long, ids binary, decoded binary"
    )


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the decoded text."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    encoded = encode_texts(read(spark, tables_dir, "documents"), ranks)
    return decode_texts(encoded, ranks).select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
