"""Message ids on the wire and event times."""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from polarity.functions._cols import as_col

# An id is an optional sign and decimal digits, nothing else (no spaces).
ASCII_ID_PATTERN = r"^[+-]?[0-9]+\z"
EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
MICROS_PER_SECOND = 1_000_000


@lru_cache(maxsize=1)
def _decimal_digit_table() -> tuple[str, str]:
    """Every Unicode decimal digit (category Nd) and its ASCII digit.

    Built from the Unicode database rather than written out, since there are
    several hundred such characters.
    """
    src, dst = [], []
    for cp in range(sys.maxunicode + 1):
        ch = chr(cp)
        if "0" <= ch <= "9":
            continue
        if unicodedata.category(ch) == "Nd":
            src.append(ch)
            dst.append(str(unicodedata.decimal(ch)))
    return "".join(src), "".join(dst)


def ascii_digits(col: Column | str) -> Column:
    """Replace every Unicode decimal digit by its ASCII digit (full-width ``１`` -> ``1``)."""
    src, dst = _decimal_digit_table()
    return F.translate(as_col(col), src, dst)


def parse_message_id(col: Column | str) -> Column:
    """Parse a wire id as a signed 64-bit message id, or null when invalid.

    Valid ids are an optional single ``+`` or ``-`` followed by one or more
    decimal digits of any script, and nothing else, within the signed 64-bit
    range: ``+12`` and ``012`` give 12; ``" 12 "``, ``12.0``, ``x12``, null and
    overflowing values give null.
    """
    digits = ascii_digits(col)
    return F.when(digits.rlike(ASCII_ID_PATTERN), digits.try_cast("bigint"))


def micros_since_epoch(col: Column | str) -> Column:
    """Exact microseconds since 1970-01-01 of a wall-clock (NTZ) time read as UTC."""
    return F.timestamp_diff("MICROSECOND", F.expr(EPOCH_NTZ), as_col(col))


def epoch_seconds(col: Column | str) -> Column:
    """Whole seconds since 1970-01-01 of a wall-clock (NTZ) time read as UTC, rounded down.

    Exact integer arithmetic, independent of the session time zone.
    """
    micros = micros_since_epoch(col)
    whole = micros - F.pmod(micros, F.lit(MICROS_PER_SECOND))
    return (whole / F.lit(MICROS_PER_SECOND)).cast("bigint")


def hour_start(col: Column | str) -> Column:
    """Truncate a wall-clock (NTZ) time to the hour, keeping it wall-clock (NTZ)."""
    micros = micros_since_epoch(col)
    hour = F.lit(3600 * MICROS_PER_SECOND)
    return F.timestamp_add("MICROSECOND", micros - F.pmod(micros, hour), F.expr(EPOCH_NTZ))
