"""JSON payloads of the two message topics.

Raw events carry ``{"tweetId": string, "text": string, "timestamp": long}`` and
results carry ``{"tweetId": string, "sentiment": string, "score": double}``.
Decoding is ``from_json`` with a fixed schema: names match case-sensitively,
extra keys are ignored, a missing or unconvertible field is null, and a JSON
number read into a string field keeps its text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from polarity.functions._cols import as_col

RAW_EVENT_SCHEMA = StructType(
    [
        StructField("tweetId", StringType()),
        StructField("text", StringType()),
        StructField("timestamp", LongType()),
    ]
)

RESULT_EVENT_SCHEMA = StructType(
    [
        StructField("tweetId", StringType()),
        StructField("sentiment", StringType()),
        StructField("score", DoubleType()),
    ]
)


def payload_text(value: Column | str) -> Column:
    """A binary payload read as UTF-8 text (invalid bytes become U+FFFD)."""
    return as_col(value).cast("string")


#: JSON as the standard has it; Spark also accepts single quotes and NaN by default.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json_object(text: Column | str) -> Column:
    """True when the text is exactly one JSON object, keys may repeat; false for arrays,
    scalars, ``null``, empty or malformed text and several objects; null when the text is null.

    The JSON parser stops after the first value. So the text is parsed as the only element of
    an array and as the only field of an object: whatever follows the object breaks one of them.
    """
    t = as_col(text)
    alone = F.json_array_length(F.concat(F.lit("["), t, F.lit("]"))) == 1
    field = F.from_json(F.concat(F.lit('{"v":'), t, F.lit("}")), "map<string,string>", STRICT)
    one_object = t.rlike(r"^[ \t\r\n]*\{") & alone & field.isNotNull()
    return F.when(t.isNotNull(), F.coalesce(one_object, F.lit(False)))


def decode_raw_event(text: Column | str) -> Column:
    """Struct ``{tweetId, text, timestamp}`` of a raw event; all null for a bad payload."""
    return F.from_json(as_col(text), RAW_EVENT_SCHEMA)


def decode_result_event(text: Column | str) -> Column:
    """Struct ``{tweetId, sentiment, score}`` of a result; all null for a bad payload."""
    return F.from_json(as_col(text), RESULT_EVENT_SCHEMA)


def encode_json(*cols: Column | str) -> Column:
    """One JSON object of the given columns, in order; null fields are omitted."""
    return F.to_json(F.struct(*[as_col(c) for c in cols]))
