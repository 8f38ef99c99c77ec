"""Words of whole columns of texts as 64-bit hashes, without a Python object for each."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc


def distinct_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct words of a column, the place of each word in them, and where the
    words of each text start and end in those places.

    A-Z become lower case; words are what lies between ASCII white space. A null text
    has no words.
    """
    texts = pc.ascii_lower(pc.fill_null(texts, ""))
    split = pc.ascii_split_whitespace(texts)
    words = split.flatten().dictionary_encode()
    bounds = split.offsets.to_numpy()
    places, distinct = words.indices.to_numpy(), words.dictionary.to_numpy(zero_copy_only=False)
    full = (distinct != "")[places] if len(distinct) else np.zeros(0, bool)
    return distinct, places[full], np.concatenate([[0], np.cumsum(full)])[bounds - bounds[0]]


def hashes(strings: np.ndarray) -> np.ndarray:
    """Equal 64-bit hashes of equal strings in every process."""
    return pd.util.hash_array(strings.astype(object), categorize=False)


def mix(values: np.ndarray) -> np.ndarray:
    """A hash of 64-bit integers."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of ``values`` between each two neighbouring ``bounds``."""
    total = np.concatenate([[0], np.cumsum(values)])
    return total[bounds[1:]] - total[bounds[:-1]]
