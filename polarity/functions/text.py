"""Text normalisation shared by training, batch scoring and stream scoring.

Every function maps a ``Column`` to a ``Column`` built only from Spark SQL
built-ins, so the whole cleaning chain fuses into one whole-stage-codegen
projection and runs JVM-side on every executor.

The five cleaning stages run in a fixed order and do not commute:

1. lower-case (full Unicode rules);
2. delete ``http`` together with the run of non-whitespace after it;
3. delete ``@`` together with the run of ``[A-Za-z0-9_]`` after it;
4. delete every character that is not an ASCII letter or whitespace;
5. replace every whitespace run with one space, without trimming.

"Whitespace" in stages 2-5 is the Java regex class ``\\s``: space, tab, LF,
VT, FF and CR.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from polarity.functions._cols import as_col

# Regex fragments of the cleaning stages (Java regex syntax, as Spark uses).
URL_PATTERN = r"http\S+"
MENTION_PATTERN = r"@\w+"
NON_LETTER_PATTERN = r"[^a-zA-Z\s]"
WHITESPACE_RUN_PATTERN = r"\s+"

# Characters that make a submitted text blank: Java's Character.isWhitespace,
# i.e. the Unicode space separators except the no-break spaces U+00A0, U+2007
# and U+202F, plus U+2028, U+2029, tab, LF, VT, FF, CR and U+001C..U+001F.
BLANK_CHARS_CLASS = (
    r"[\x{0020}\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{205F}\x{3000}"
    r"\x{2028}\x{2029}\t\n\x{000B}\f\r\x{001C}-\x{001F}]"
)
BLANK_TEXT_PATTERN = "^" + BLANK_CHARS_CLASS + r"*\z"

# Spark's default English stop-word list (StopWordsRemover, 181 words), as
# shipped with Spark. The model's stop-word stage and the reference SQL use this
# copy, which the tests compare with Spark's own.
ENGLISH_STOP_WORDS = tuple("""
i me my myself we our ours ourselves you your yours yourself yourselves he him
his himself she her hers herself it its itself they them their theirs themselves
what which who whom this that these those am is are was were be been being have
has had having do does did doing a an the and but if or because as until while
of at by for with about against between into through during before after above
below to from up down in out on off over under again further then once here
there when where why how all any both each few more most other some such no nor
not only own same so than too very s t can will just don should now i'll you'll
he'll she'll we'll they'll i'd you'd he'd she'd we'd they'd i'm you're he's
she's it's we're they're i've we've you've they've isn't aren't wasn't weren't
haven't hasn't hadn't don't doesn't didn't won't wouldn't shan't shouldn't
mustn't can't couldn't cannot could here's how's let's ought that's there's
what's when's where's who's why's would
""".split())


def lowercase(col: Column | str) -> Column:
    """Stage 1: full Unicode lower-casing (so ``HTTP://`` is caught by stage 2)."""
    return F.lower(as_col(col))


def strip_urls(col: Column | str) -> Column:
    """Stage 2: delete ``http`` plus the following non-whitespace run, even mid-word.

    A bare ``http`` followed by whitespace or the end stays; ``www.`` links stay.
    """
    return F.regexp_replace(as_col(col), URL_PATTERN, "")


def strip_mentions(col: Column | str) -> Column:
    """Stage 3: delete ``@`` plus the following ``[A-Za-z0-9_]`` run (also in e-mail)."""
    return F.regexp_replace(as_col(col), MENTION_PATTERN, "")


def letters_only(col: Column | str) -> Column:
    """Stage 4: delete everything but ASCII letters and whitespace, leaving no gap."""
    return F.regexp_replace(as_col(col), NON_LETTER_PATTERN, "")


def collapse_whitespace(col: Column | str) -> Column:
    """Stage 5: one space per whitespace run; leading and trailing spaces stay."""
    return F.regexp_replace(as_col(col), WHITESPACE_RUN_PATTERN, " ")


def clean_text(col: Column | str) -> Column:
    """All five stages composed; null stays null.

    The result holds only ``a-z`` and single spaces. Cleaning it again may change it:
    deleted characters can join the letters around them to a new ``http``.
    """
    return collapse_whitespace(letters_only(strip_mentions(strip_urls(lowercase(col)))))


def clean_text_steps(col: Column | str) -> dict[str, Column]:
    """Every intermediate stage by name, for auditing what each stage removes."""
    lowered = lowercase(col)
    no_links = strip_urls(lowered)
    no_mentions = strip_mentions(no_links)
    letters = letters_only(no_mentions)
    return {
        "lowered": lowered,
        "no_links": no_links,
        "no_mentions": no_mentions,
        "letters_only": letters,
        "cleaned": collapse_whitespace(letters),
    }


def tokens_sql(col_sql: str) -> str:
    """SQL splitting ``col_sql`` like MLlib's tokenizer, but null-safe.

    Lower-cases and splits at every single whitespace character; a leading
    empty token stays and trailing ones go, so ``''`` gives ``['']``, ``' '``
    gives ``[]`` and ``' a b '`` gives ``['', 'a', 'b']``. Null gives null
    instead of failing, so the optimizer may evaluate it on any row.
    """
    c = col_sql
    # Backslashes are doubled: Spark's SQL parser unescapes string literals.
    return (
        f"CASE WHEN {c} = '' THEN array('') "
        rf"WHEN {c} RLIKE '^\\s+\\z' THEN CAST(array() AS ARRAY<STRING>) "
        rf"ELSE split(regexp_replace(lower({c}), '\\s+\\z', ''), '\\s') END"
    )


def without_stop_words_sql(tokens_sql_expr: str, words: tuple[str, ...] | list[str] | None = None) -> str:
    """SQL keeping, in order, the tokens that are not stop words (compared
    ignoring case); empty tokens stay. Null gives null."""
    words = ENGLISH_STOP_WORDS if words is None else tuple(words)
    listed = ", ".join('"' + w.lower().replace("\\", "\\\\").replace('"', '\\"') + '"' for w in words)
    if not listed:
        return tokens_sql_expr
    return f"filter({tokens_sql_expr}, w -> NOT (lower(w) IN ({listed})))"


def tokenize(col: str) -> Column:
    """Token array of the text column ``col`` (see ``tokens_sql``)."""
    return F.expr(tokens_sql(f"`{col}`"))


def remove_stop_words(tokens_col: str, words: tuple[str, ...] | list[str] | None = None) -> Column:
    """Token array of ``tokens_col`` without stop words (default: Spark's English list)."""
    return F.expr(without_stop_words_sql(f"`{tokens_col}`", words))


def is_blank(col: Column | str) -> Column:
    """True when the text is empty or only Java whitespace (U+00A0 is not blank)."""
    return as_col(col).rlike(BLANK_TEXT_PATTERN)


def java_trim(col: Column | str) -> Column:
    """Strip every character up to U+0020 from both ends, like Java's ``String.trim``.

    Spark's own ``trim`` strips only spaces; tabs, newlines and other control
    characters must go too.
    """
    return F.regexp_replace(as_col(col), r"^[\x00-\x20]+|[\x00-\x20]+\z", "")
