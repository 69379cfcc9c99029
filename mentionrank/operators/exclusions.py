"""Apply the curated blocklist of brands and public figures, rarely mentioned for their books.

Patterns are case-sensitive and match anywhere in an author's name. A dot matches any single
character except a line feed, and all other characters are literal.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    concat,
    explode,
    length,
    lit,
    regexp_like,
    regexp_replace,
    replace,
    right,
    split,
    struct,
    transform,
)

from mentionrank.functions.text import character_ngrams
from mentionrank.operators.joins import skew_aware_join

MAX_INLINE_PATTERNS = 1000

_NGRAM_LENGTH = 6


def flag_blocked_authors(
    books: DataFrame, blocklist: DataFrame, max_inline: int = MAX_INLINE_PATTERNS
) -> DataFrame:
    """Add ``is_blocked``: whether any ``pattern`` in ``blocklist`` matches the row's ``author``.

    Up to ``max_inline`` patterns are combined into a single regex. Larger blocklists use a join.
    """
    patterns = blocklist.select(_as_regex("pattern")).take(max_inline + 1)
    if len(patterns) > max_inline:
        flagged = skew_aware_join(
            books, _find_blocked_names(books, blocklist), ["author"], "left"
        )
        return flagged.fillna({"is_blocked": False})
    combined_regex = "|".join(regex for (regex,) in patterns) if patterns else "(?!)"
    return books.withColumn("is_blocked", col("author").rlike(combined_regex))


def _as_regex(pattern_col: str) -> Column:
    escaped = regexp_replace(pattern_col, r"[^.\p{L}\p{N}]", r"\\$0")
    return replace(escaped, lit("."), lit(r"[^\n]"))


def _find_blocked_names(books: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Find blocked authors, testing each name only against patterns that share a literal n-gram.

    Among wildcard-only patterns, only the shortest is tested because it subsumes the others.
    """
    literal_suffixes = transform(
        split("pattern", r"\."),
        lambda literal: struct(
            length(literal), right(literal, lit(_NGRAM_LENGTH)).alias("end")
        ),
    )
    patterns = blocklist.select(
        array_max(literal_suffixes)["end"].alias("piece"),
        _as_regex("pattern").alias("regex"),
    )
    ngrams = [
        character_ngrams(col("author"), size) for size in range(1, _NGRAM_LENGTH + 1)
    ]
    authors = books.select("author").distinct()
    ngram_matches = authors.withColumn("piece", explode(concat(*ngrams))).join(
        patterns, "piece"
    )
    ngram_matches = ngram_matches.filter(regexp_like("author", "regex")).select(
        "author"
    )
    shortest_wildcard = patterns.filter("piece = ''").agg(F.min("regex")).scalar()
    wildcard_matches = authors.filter(regexp_like("author", shortest_wildcard))
    return (
        ngram_matches.union(wildcard_matches)
        .distinct()
        .withColumn("is_blocked", lit(True))
    )
