"""Column-level functions: ``Column -> Column``, built from Spark SQL built-ins."""

from polarity.functions.codec import (
    RAW_EVENT_SCHEMA,
    RESULT_EVENT_SCHEMA,
    decode_raw_event,
    decode_result_event,
    encode_json,
    is_json_object,
    payload_text,
)
from polarity.functions.ids import ascii_digits, epoch_seconds, hour_start, parse_message_id
from polarity.functions.labels import canonical_sentiment, merge_labels
from polarity.functions.text import (
    ENGLISH_STOP_WORDS,
    clean_text,
    clean_text_steps,
    collapse_whitespace,
    is_blank,
    java_trim,
    letters_only,
    lowercase,
    strip_mentions,
    strip_urls,
)

__all__ = [
    "ENGLISH_STOP_WORDS",
    "RAW_EVENT_SCHEMA",
    "RESULT_EVENT_SCHEMA",
    "ascii_digits",
    "canonical_sentiment",
    "clean_text",
    "clean_text_steps",
    "collapse_whitespace",
    "decode_raw_event",
    "decode_result_event",
    "encode_json",
    "epoch_seconds",
    "hour_start",
    "is_blank",
    "is_json_object",
    "java_trim",
    "letters_only",
    "lowercase",
    "merge_labels",
    "parse_message_id",
    "payload_text",
    "strip_mentions",
    "strip_urls",
]
