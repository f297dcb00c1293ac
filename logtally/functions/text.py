"""Column expressions for the word-cleaning rule.

Every word job in the library applies the same rule to a text column:

1. split the text on whitespace;
2. in each token delete every character except ASCII letters and the ASCII
   apostrophe (U+0027), then lower-case it;
3. drop the token if it is empty or a stop word;
4. delete its apostrophes;
5. drop it if it is now empty or a stop word.

Both stop-word passes matter: ``we'll`` is dropped by step 3 while ``well``
survives, and a quoted ``'the'`` is only caught by step 5.

Step 2 is applied to the whole text before splitting, keeping the whitespace
characters.  That gives the same tokens as cleaning each token after the
split, but the plan carries one regex evaluation per row instead of one per
token predicate.  Everything here is a built-in Spark expression, so it stays
inside whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from string import ascii_letters

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Whitespace as Python's str.split() understands it: U+0009-U+000D,
# U+001C-U+0020, U+0085, U+00A0, U+1680, U+2000-U+200A, U+2028, U+2029,
# U+202F, U+205F, U+3000.  Written as the body of a Java regex class.
UNICODE_WHITESPACE = (
    r"\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
)
# Whitespace as java.util.StringTokenizer understands it: space, tab, line
# feed, carriage return and form feed.
ASCII_WHITESPACE = r" \t\n\r\f"

WHITESPACE = {"unicode": UNICODE_WHITESPACE, "ascii": ASCII_WHITESPACE}

# A stop list of up to this many words is embedded in the plan as a hashed set;
# a longer one stays a table.
EMBEDDED_STOP_WORDS = 100_000


def stop_words_from(table: DataFrame, column: str = "word") -> list[str] | DataFrame:
    """Read a stop list from a one-column table.

    A list that is too long to be part of a plan is returned as a table of its
    distinct words. ``explode_clean_words`` takes either.
    """
    words = table.where(F.col(column).isNotNull()).select(F.col(column).alias("word")).distinct()
    rows = words.limit(EMBEDDED_STOP_WORDS + 1).collect()
    return words if len(rows) > EMBEDDED_STOP_WORDS else sorted(r[0] for r in rows)


def ascii_lower(text: Column) -> Column:
    """``A-Z`` in lower case, every other character as written."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _ws(whitespace: str) -> str:
    try:
        return WHITESPACE[whitespace]
    except KeyError:
        raise ValueError(f"whitespace must be one of {sorted(WHITESPACE)}") from None


def raw_tokens(text: Column, whitespace: str = "unicode") -> Column:
    """Array of whitespace-separated tokens, exactly as written, no empties."""
    pieces = F.split(text, f"[{_ws(whitespace)}]+")
    return F.filter(pieces, lambda t: t != F.lit(""))


def letters_only(text: Column, whitespace: str = "unicode") -> Column:
    """Step 2 applied to a whole text: keep ASCII letters, ``'`` and whitespace.

    Letters written one by one are found by a single look-up, ranges by a test
    each; so only the few other characters are compared with the whitespace.
    """
    return F.lower(F.regexp_replace(text, f"[^{ascii_letters}' ](?<![{_ws(whitespace)}])", ""))


def embedded(stop_words: Sequence[str] | DataFrame) -> list[str]:
    """A stop list that can be part of an expression; a table can't."""
    if isinstance(stop_words, DataFrame):
        raise ValueError(f"this job takes stop lists of up to {EMBEDDED_STOP_WORDS} words")
    return list(stop_words)


def _not_stop(word: Column, stop_words: Sequence[str] | DataFrame) -> Column:
    return (word != F.lit("")) & ~word.isin(embedded(stop_words))


def _without_stop_words(words: DataFrame, column: str, stop_words: Sequence[str] | DataFrame) -> DataFrame:
    """The rows whose word is neither empty nor a stop word."""
    if isinstance(stop_words, DataFrame):
        filled = words.where(F.col(column) != "")
        return filled.join(stop_words.select(F.col("word").alias("_stop")), F.col(column) == F.col("_stop"), "left_anti")
    return words.where(_not_stop(F.col(column), stop_words))


def clean_word_array(
    text: Column, stop_words: Sequence[str], whitespace: str = "unicode"
) -> Column:
    """Array of the clean words of ``text``, in order and with repeats.

    A null text gives an empty array, never null.
    """
    tokens = F.split(letters_only(text, whitespace), f"[{_ws(whitespace)}]+")
    first = F.filter(tokens, lambda t: _not_stop(t, stop_words))
    stripped = F.transform(first, lambda t: F.replace(t, F.lit("'"), F.lit("")))
    words = F.filter(stripped, lambda w: _not_stop(w, stop_words))
    return F.coalesce(words, F.array().cast("array<string>"))


def clean_text(
    text: Column, stop_words: Sequence[str], whitespace: str = "unicode"
) -> Column:
    """The clean words of ``text`` joined by single spaces ('' when none)."""
    return F.array_join(clean_word_array(text, stop_words, whitespace), " ")


def explode_clean_words(
    df: DataFrame,
    text_col: str,
    stop_words: Sequence[str] | DataFrame,
    keep: Iterable[str] = (),
    whitespace: str = "unicode",
    word_col: str = "word",
) -> DataFrame:
    """One row per clean word of ``text_col``, carrying the ``keep`` columns.

    The two stop-word passes run as plain filters after the explode, where the
    stop list becomes a hashed set inside generated code. A stop list that is a
    table is applied by anti-joins instead.
    """
    keep = list(keep)
    ws = _ws(whitespace)
    tokens = df.select(
        *keep,
        F.explode(F.split(letters_only(F.col(text_col), whitespace), f"[{ws}]+")).alias(
            "_token"
        ),
    )
    first = _without_stop_words(tokens, "_token", stop_words)
    stripped = first.select(
        *keep, F.replace(F.col("_token"), F.lit("'"), F.lit("")).alias(word_col)
    )
    return _without_stop_words(stripped, word_col, stop_words)


def is_stop_token(token: Column, stop_words: Sequence[str]) -> Column:
    """True when a raw token is removed by a stop-word pass of the rule."""
    letters = F.lower(F.regexp_replace(token, "[^a-zA-Z']", ""))
    stripped = F.replace(letters, F.lit("'"), F.lit(""))
    return letters.isin(embedded(stop_words)) | stripped.isin(embedded(stop_words))
