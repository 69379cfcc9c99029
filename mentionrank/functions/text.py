"""Tokenisation, whitespace handling and text normalisation for search keys."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    btrim,
    coalesce,
    col,
    concat,
    lit,
    lower,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    split,
    trim,
    when,
)

from mentionrank.functions.arrays import let

# Articles, honorifics and name suffixes, in removal order.
STOP_WORDS = tuple("a an the dr mr mrs prof msgr rev rt sr jr phd lcsw esq".split())

# Bracketed text such as a series name or an edition note. Matches never span lines.
PARENTHESISED = r"\([^)\n]*\)"
ANGLE_BRACKETED = r"<[^>\n]*>"
BRACKET_PATTERNS = (PARENTHESISED, ANGLE_BRACKETED)

# Java's \w and \s match only ASCII, so use explicit Unicode character classes.
WORD_CHARACTER = r"[\p{L}\p{N}_]"
NON_WORD_CHARACTER = r"[^\p{L}\p{N}_]"
SPACE = r"\p{IsWhite_Space}"
NON_SPACE = r"\P{IsWhite_Space}"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace; ``trim`` removes only plain spaces."""
    return regexp_replace(text, rf"\A{SPACE}+|(?<!{SPACE}){SPACE}++\z", "")


def is_blank(text: Column | str) -> Column:
    """Check whether the text is null, empty or whitespace-only."""
    return ~coalesce(regexp_like(text, lit(NON_SPACE)), lit(False))


def word_set(text: Column | str) -> Column:
    """Return the distinct lowercase tokens (runs of letters, numbers and underscores)."""
    return array_distinct(regexp_extract_all(lower(text), lit(f"{WORD_CHARACTER}+"), 0))


def strip_bracketed(
    text: Column | str, patterns: Sequence[str] = BRACKET_PATTERNS
) -> Column:
    """Replace each pattern with a space, in order: by default ``(...)``, then ``<...>``."""
    stripped = col(text) if isinstance(text, str) else text
    for pattern in patterns:
        stripped = regexp_replace(stripped, pattern, " ")
    return stripped


def remove_stop_words(
    text: Column | str, stop_words: Sequence[str] = STOP_WORDS
) -> Column:
    """Lowercase the text and remove stop words that occur between spaces or at either end.

    Each word gets one left-to-right pass, so a long run of the same stop word is only partly
    removed. Adjacent punctuation prevents a match: ``dr`` is removed but ``dr.`` is not. Do not
    change this behaviour, as keys already sent to the counts API were built this way.
    """
    if not stop_words:
        return lower(text)

    # Lowercased text cannot contain A or Z, so they are safe start and end sentinels.
    start = lit("A")
    end = lit("Z")
    space = lit(" ")

    def remove_word(acc: Column, word: Column) -> Column:
        acc = replace(acc, concat(space, word, space), space)
        acc = replace(acc, concat(space, word, end), end)
        acc = replace(acc, concat(start, word, space), start)
        return replace(acc, lit("  "), space)

    words = split(lit("\n".join(stop_words).lower()), "\n")
    return btrim(
        aggregate(words, concat(start, lower(text), end), remove_word), lit("AZ")
    )


def normalize_text(
    text: Column | str,
    stop_words: Sequence[str] = STOP_WORDS,
    bracket_patterns: Sequence[str] = BRACKET_PATTERNS,
) -> Column:
    """Normalise text to single-spaced lowercase words, removing bracketed text and stop words.

    Stop words are removed both before and after stripping bracketed text. With the default
    patterns, pass order matters only when a stop word precedes another or ends the text, so all
    other text uses a single-pass fast path.
    """
    stop_regex = (
        " (?:" + "|".join(re.escape(word.lower()) for word in stop_words) + ")(?= )"
    )
    first_pass = strip_bracketed(remove_stop_words(text, stop_words), bracket_patterns)
    cleaned = second_pass = remove_stop_words(first_pass, stop_words)

    def apply_fast_path(padded: Column) -> Column:
        order_matters = padded.rlike(rf"{stop_regex} *(?:{stop_regex}|\z)")
        return when(order_matters, second_pass).otherwise(
            regexp_replace(padded, stop_regex, "")
        )

    if tuple(bracket_patterns) == BRACKET_PATTERNS and "".join(stop_words).isalnum():
        padded = concat(lit(" "), strip_bracketed(lower(text)), lit(" "))
        cleaned = let(padded, apply_fast_path)
    return trim(regexp_replace(cleaned, f"{NON_WORD_CHARACTER}+", " "))


def character_ngrams(text: Column, size: int) -> Column:
    """Return the distinct character n-grams of length ``size``; empty if the text is shorter."""
    return array_distinct(regexp_extract_all(text, lit(rf"(?s)(?=(.{{{size}}}))."), 1))
