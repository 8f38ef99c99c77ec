"""Language identification by compression.

Each language has dictionaries of its own text. A text is compressed with every
language's dictionaries; the language whose dictionaries make it smallest is its
language. Nothing is tokenised and no features are chosen.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polarity.llm.samples import per_label, remainder
from polarity.llm.workspace import read, slices

UNDETERMINED = "und"
#: Labelled documents read for each language, and bytes of the dictionary made of them.
DOCUMENTS, DICTIONARY_BYTES = 400, 64_000
#: A text is compressed in blocks of this many bytes, so that a long one keeps
#: leaning on the dictionaries and not on its own beginning.
BLOCK_BYTES = 2048

_NO_LETTERS = regex.compile(r"\P{L}+")
#: Characters read of a labelled document, from a place of its own.
_PART = 2000


def words_only(text: str) -> bytes:
    """Lower-case words with single spaces: case and marks say little about a language."""
    return _NO_LETTERS.sub(" ", text.lower()).strip().encode()


def fit_dictionaries(examples: DataFrame) -> dict[str, bytes]:
    """Raw dictionary contents by language from ``examples`` (doc_id, text, label), which
    must be a bounded sample: they are put together on the driver. Every example gives an
    equal part, so that one long text doesn't fill a dictionary. It is taken from anywhere in
    the text, by a hash of the id, so that common openings don't fill one either."""
    places = F.greatest(F.length("text") - _PART, F.lit(0)) + 1
    part = F.substring("text", 1 + F.pmod(F.xxhash64("doc_id"), places).cast("int"), F.lit(_PART)).alias("text")
    texts: dict[str, list[bytes]] = {}
    for row in examples.select("label", "doc_id", part).orderBy("label", "doc_id", "text").collect():
        texts.setdefault(row.label, []).append(words_only(row.text))
    return {
        language: b" ".join(text[: max(160, DICTIONARY_BYTES // len(own))] for text in own)[
            :DICTIONARY_BYTES
        ]
        for language, own in texts.items()
    }


class Compressors:
    """Sizes of texts under the dictionary of each language."""

    def __init__(self, dictionaries: Mapping[str, bytes]):
        self.languages = sorted(dictionaries)
        self.compressors = [_compressor(dictionaries[language]) for language in self.languages]

    def sizes(self, data: bytes) -> np.ndarray:
        """Compressed bytes of ``data`` by language."""
        blocks = [data[at : at + BLOCK_BYTES] for at in range(0, len(data), BLOCK_BYTES)]
        return np.array(
            [sum(len(one.compress(block)) for block in blocks) for one in self.compressors]
        )


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    options = zstandard.ZstdCompressionParameters.from_level(
        12,
        min_match=3,
        source_size=BLOCK_BYTES,
        dict_size=len(content),
        write_content_size=False,
        write_checksum=False,
        write_dict_id=False,
    )
    dictionary.precompute_compress(compression_params=options)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=options)


def identify_languages(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.01
) -> DataFrame:
    """The language of every document of ``docs`` (doc_id, text).

    Returns ``doc_id``, ``language`` (the best one; ``und`` for a text that is null or
    has no letter, or when no language was learned), ``margin`` (by how much of its size
    the second best language compresses worse, 0 to 1) and ``accepted``, false where the
    margin is under ``min_margin`` and the choice should not be relied on. Equal sizes go
    to the first language by name. Repeated rows stay; other columns are ignored.
    """
    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = Compressors(dictionaries)
        for batch in slices(batches):
            languages, margins = [], []
            for text in batch.column(1).to_pylist():
                best, margin = UNDETERMINED, 0.0
                words = words_only(text or "")
                if words and dictionaries:
                    sizes = compressors.sizes(words)
                    best = compressors.languages[int(np.argmin(sizes))]
                    first, second = np.sort(np.append(sizes, sizes.max()))[:2]
                    margin = float((second - first) / second)
                languages.append(best)
                margins.append(margin)
            accepted = [margin >= min_margin for margin in margins]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(languages, pa.string()),
                    pa.array(margins, pa.float64()),
                    pa.array(accepted, pa.bool_()),
                ],
                ["doc_id", "language", "margin", "accepted"],
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        identify, "doc_id long, language string, margin double, accepted boolean"
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = read(spark, tables_dir, "documents")
    known = docs.where(F.col("lang").isNotNull() & (remainder("doc_id", 4) != 2))
    examples = per_label(docs, known.select("doc_id", F.col("lang").alias("label")), DOCUMENTS)
    found = identify_languages(docs, fit_dictionaries(examples))
    return found.select(
        "doc_id",
        (remainder("doc_id", 4) == 2).alias("held_out"),
        F.col("language").alias("lang_pred"),
        F.col("margin").alias("score"),
        "accepted",
    )
