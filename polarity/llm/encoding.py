"""Fast exact byte-level BPE encoding of whole columns of texts.

The split pattern looks ahead only where white-space characters follow each other.
Texts without such a place, most of them, take a pattern without the look-ahead,
which the regular-expression engine matches about twice as fast.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Callable
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

#: How the vocabularies split a text before merging bytes.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
#: Two white-space characters in a row; only there does the pattern look ahead.
WIDE_SPACE = r"[\t-\r \x{85}\p{Z}]{2}"


def parse_ranks(file: bytes) -> dict[bytes, int]:
    """Token bytes and their ids from the content of a ``.tiktoken`` file."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file.splitlines())}


def pack(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    return array("I", ids).tobytes()


@lru_cache(maxsize=2)
def text_encoder(file: bytes) -> Callable[[pa.Array], list[bytes]]:
    """An encoder by a ``.tiktoken`` file's content, one per worker process: the packed
    ids of each text of a column, none for a null text."""
    ranks = parse_ranks(file)

    def by(pattern: str) -> Callable[[str], list[int]]:
        return tiktoken.Encoding(
            "corpus", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        ).encode_ordinary

    encoders = by(SPLIT_PATTERN.replace(r"|\s+(?!\S)", "")), by(SPLIT_PATTERN)

    def encode(texts: pa.Array) -> list[bytes]:
        texts = pc.fill_null(texts, "")
        wide = pc.match_substring_regex(texts, WIDE_SPACE).to_pylist()
        return [
            pack(encoders[at](text)) for at, text in zip(wide, texts.to_pylist(), strict=True)
        ]

    return encode
