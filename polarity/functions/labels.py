"""Label recoding: the training-time merge and the label stored with a message."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from polarity.functions._cols import as_col
from polarity.functions.text import java_trim

# Training merges exactly this label into another one (case and spaces matter).
DEFAULT_LABEL_MERGES = {"Irrelevant": "Neutral"}

# Labels that are stored as neutral, in exactly these spellings.
STORED_AS_NEUTRAL = ("Irrelevant", "irrelevant")
NEUTRAL_LABEL = "NEUTRAL"
UNKNOWN_LABEL = "UNKNOWN"


def merge_labels(col: Column | str, merges: dict[str, str] | None = None) -> Column:
    """Exact, case-sensitive recode of training labels; other labels pass through."""
    c = as_col(col)
    merges = DEFAULT_LABEL_MERGES if merges is None else merges
    out = c
    for src, dst in merges.items():
        out = F.when(c == F.lit(src), F.lit(dst)).otherwise(out)
    return out


def canonical_sentiment(col: Column | str) -> Column:
    """The label stored with a message for a raw result label.

    Null becomes ``UNKNOWN``. Otherwise the value is trimmed like Java's
    ``String.trim`` (every character up to U+0020). ``Irrelevant`` and
    ``irrelevant`` become ``NEUTRAL``, and anything else is upper-cased by full
    Unicode rules, so ``IRRELEVANT`` stays and ``''`` stays ``''``.
    """
    c = as_col(col)
    trimmed = java_trim(c)
    mapped = F.when(trimmed.isin(*STORED_AS_NEUTRAL), F.lit(NEUTRAL_LABEL)).otherwise(F.upper(trimmed))
    return F.when(c.isNull(), F.lit(UNKNOWN_LABEL)).otherwise(mapped)
