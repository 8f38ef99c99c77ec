"""Reference SQL (DuckDB dialect) stating exactly what the queries return.

Each ``sql/<query>.sql`` file beside this module computes one query's result
from the input tables, registered as views under their names. Shared pieces
(the cleaning chain, prepared splits, decoded results) are written once below
and spliced in where a file says ``{{name}}``. The tests run every file and
compare it with the Spark job of the same name.
"""

from __future__ import annotations

from functools import lru_cache
from pathlib import Path

from polarity.functions.text import ENGLISH_STOP_WORDS

SQL_DIR = Path(__file__).with_name("sql")

# Java's \s is [ \t\n\x0B\f\r]; RE2's \s lacks the vertical tab.
_WS = r"\s\x0b"


def _clean(expr: str) -> str:
    lowered = f"lower({expr})"
    no_links = f"regexp_replace({lowered}, 'http[^{_WS}]+', '', 'g')"
    no_mentions = f"regexp_replace({no_links}, '@[A-Za-z0-9_]+', '', 'g')"
    letters = f"regexp_replace({no_mentions}, '[^a-zA-Z{_WS}]', '', 'g')"
    return f"regexp_replace({letters}, '[{_WS}]+', ' ', 'g')"


def _prepared(table: str) -> str:
    return f"""(SELECT id, entity, text,
        CASE WHEN sentiment = 'Irrelevant' THEN 'Neutral' ELSE sentiment END AS target,
        {_clean('text')} AS cleaned_text
      FROM {table} WHERE text IS NOT NULL AND sentiment IS NOT NULL)"""


def _tokens(expr: str) -> str:
    # Cleaned text holds only a-z and single spaces.
    return f"""(CASE WHEN {expr} = '' THEN [''] WHEN {expr} = ' ' THEN []::VARCHAR[]
        ELSE string_split(rtrim({expr}, ' '), ' ') END)"""


def _stop_words() -> str:
    return "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in ENGLISH_STOP_WORDS) + "]"


def _filtered(table: str) -> str:
    tokens = _tokens("cleaned_text")
    return f"""(SELECT p.*, t.tokens,
        list_filter(t.tokens, lambda w: NOT list_contains({_stop_words()}, lower(w))) AS filtered
      FROM {_prepared(table)} p, LATERAL (SELECT {tokens} AS tokens) t)"""


# Java's Character.isWhitespace: space separators except the no-break ones,
# line and paragraph separators, tab, LF, VT, FF, CR and U+001C..U+001F.
_BLANK = r"[ \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{205F}\x{3000}\x{2028}\x{2029}\t\n\x0b\f\r\x1c-\x1f]*"

_FULLWIDTH = "０１２３４５６７８９"


# Payload bytes that are not UTF-8 have no agreed text; both sides show this.
INVALID_UTF8 = "<invalid utf-8>"


def _json_text(value: str) -> str:
    return f"""(CASE WHEN {value} IS NOT NULL AND try(decode({value})) IS NULL THEN '{INVALID_UTF8}'
        ELSE try(decode({value})) END)"""


def _is_object(text: str) -> str:
    # DuckDB evaluates JSON functions on every row, so only valid JSON reaches them.
    return f"coalesce(json_type(CASE WHEN json_valid({text}) THEN {text} END) = 'OBJECT', false)"


def _json_field_text(text: str, field: str) -> str:
    return f"""(CASE WHEN json_type({text}, '$.{field}') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN')
        THEN json_extract_string({text}, '$.{field}') END)"""


def _parse_id(expr: str) -> str:
    digits = f"translate({expr}, '{_FULLWIDTH}', '0123456789')"
    return f"(CASE WHEN regexp_full_match({digits}, '[+-]?[0-9]+') THEN try_cast({digits} AS BIGINT) END)"


def _canonical(expr: str) -> str:
    trimmed = f"regexp_replace({expr}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"
    return f"""(CASE WHEN {expr} IS NULL THEN 'UNKNOWN'
        WHEN {trimmed} IN ('Positive', 'positive') THEN 'POSITIVE'
        WHEN {trimmed} IN ('Negative', 'negative') THEN 'NEGATIVE'
        WHEN {trimmed} IN ('Neutral', 'neutral', 'Irrelevant', 'irrelevant') THEN 'NEUTRAL'
        ELSE upper({trimmed}) END)"""


def _decoded_results() -> str:
    text = "obj"
    return f"""(SELECT partition_id, record_offset, published_at, value_text, is_object,
        {_json_field_text(text, 'tweetId')} AS tweetId,
        {_json_field_text(text, 'sentiment')} AS sentiment,
        CASE WHEN json_type({text}, '$.score') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
             THEN CAST(json_extract({text}, '$.score') AS DOUBLE) ELSE 0.0 END AS score
      FROM (SELECT *, CASE WHEN is_object THEN value_text END AS obj
      FROM (SELECT *, {_is_object('value_text')} AS is_object
            FROM (SELECT *, {_json_text('value')} AS value_text FROM result_events))))"""


def _valid_results() -> str:
    return f"""(SELECT *, {_canonical('sentiment')} AS canonical
      FROM (SELECT *, {_parse_id('tweetId')} AS id FROM {_decoded_results()} WHERE is_object)
      WHERE id IS NOT NULL)"""


def _latest_results() -> str:
    return f"""(SELECT id, canonical AS sentiment, score, published_at, partition_id, record_offset, n_results
      FROM (SELECT *, row_number() OVER (PARTITION BY id
                ORDER BY published_at DESC, partition_id DESC, record_offset DESC) AS rn,
                count(*) OVER (PARTITION BY id) AS n_results
            FROM {_valid_results()})
      WHERE rn = 1)"""


def _decoded_raw() -> str:
    text = "obj"
    return f"""(SELECT partition_id, record_offset, published_at, value, value_text, is_object,
        {_json_field_text(text, 'tweetId')} AS tweetId,
        CASE WHEN json_type({text}, '$.text') = 'VARCHAR'
             THEN json_extract_string({text}, '$.text') END AS text,
        CASE WHEN json_type({text}, '$.timestamp') IN ('BIGINT', 'UBIGINT')
             THEN try_cast(json_extract_string({text}, '$.timestamp') AS BIGINT) END AS timestamp
      FROM (SELECT *, CASE WHEN is_object THEN value_text END AS obj
      FROM (SELECT *, {_is_object('value_text')} AS is_object
            FROM (SELECT *, {_json_text('value')} AS value_text FROM raw_events))))"""


def _merged_messages() -> str:
    return f"""(SELECT m.id, m.raw_data,
        CASE WHEN l.id IS NULL THEN m.processed_data
             ELSE {{'sentiment': l.sentiment, 'score': l.score}} END AS processed_data,
        m.ingested_at
      FROM messages m LEFT JOIN {_latest_results()} l ON m.id = l.id)"""


def _requests() -> str:
    return """(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY seq ORDER BY received_at) AS _rn
      FROM post_requests) WHERE _rn = 1)"""


def _validated() -> str:
    return f"""(SELECT *, reason IS NULL AS accepted FROM (SELECT *,
        CASE WHEN text IS NULL THEN 'null_text'
             WHEN regexp_full_match(text, '{_BLANK}') THEN 'blank_text' END AS reason
      FROM {_requests()}))"""


def _vocabulary() -> str:
    return f"""(SELECT term, total_count, doc_count FROM (
        SELECT term, count(*) AS total_count, count(DISTINCT doc) AS doc_count
        FROM (SELECT row_number() OVER () AS doc, filtered FROM {_filtered('labeled_train')}) d,
             LATERAL unnest(d.filtered) AS u(term)
        GROUP BY term HAVING count(DISTINCT doc) >= 5)
      ORDER BY total_count DESC, term ASC LIMIT 5000)"""


def _epoch_seconds(expr: str) -> str:
    return f"CAST(floor(epoch_us({expr}) / 1000000) AS BIGINT)"


SNIPPETS = {
    "prepared_train": lambda: _prepared("labeled_train"),
    "prepared_valid": lambda: _prepared("labeled_valid"),
    "filtered_train": lambda: _filtered("labeled_train"),
    "filtered_valid": lambda: _filtered("labeled_valid"),
    "clean_text": lambda: _clean("text"),
    "stop_words": _stop_words,
    "decoded_results": _decoded_results,
    "valid_results": _valid_results,
    "latest_results": _latest_results,
    "decoded_raw": _decoded_raw,
    "merged_messages": _merged_messages,
    "requests": _requests,
    "validated_requests": _validated,
    "vocabulary": _vocabulary,
    "blank_pattern": lambda: _BLANK,
    "payload_text": lambda: _json_text("value"),
}

FUNCTIONS = {
    "canonical": _canonical,
    "parse_id": _parse_id,
    "epoch_seconds": _epoch_seconds,
    "tokens": _tokens,
}


def render(text: str) -> str:
    """Splice shared snippets (``{{name}}``) and helpers (``{{fn:expr}}``)."""
    out = []
    rest = text
    while "{{" in rest:
        head, _, tail = rest.partition("{{")
        name, _, rest = tail.partition("}}")
        out.append(head)
        if ":" in name:
            fn, _, arg = name.partition(":")
            out.append(FUNCTIONS[fn.strip()](arg.strip()))
        else:
            out.append(SNIPPETS[name.strip()]())
    out.append(rest)
    return "".join(out)


@lru_cache(maxsize=1)
def reference_sql() -> dict[str, str]:
    """Every reference query by name, ready for DuckDB."""
    return {p.stem: render(p.read_text()) for p in sorted(SQL_DIR.glob("*.sql"))}
