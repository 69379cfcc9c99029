"""Validate and deduplicate metadata records into a catalog with one search key per book."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    coalesce,
    col,
    forall,
    get,
    isnull,
    lit,
    min_by,
    sequence,
    size,
    struct,
    when,
)

from mentionrank.defaults import CatalogSettings
from mentionrank.functions.arrays import evaluate_once
from mentionrank.functions.books import (
    author_tokens,
    join_authors,
    search_text,
    short_title,
)
from mentionrank.functions.keys import encode_query, sorted_words
from mentionrank.operators.joins import skew_aware_join
from mentionrank.operators.ordering import Order, first_per_key
from mentionrank.session import materialize

# Ingestion order. The earliest record for a key is the book's canonical record.
ARRIVAL_ORDER = ("run_id", "src_ord")

MIN_DISTINCT_WORDS = 3


def with_search_keys(
    books: DataFrame, settings: CatalogSettings = CatalogSettings()
) -> DataFrame:
    """Add ``title_short``, ``author_text``, ``search_text``, its sorted ``words`` and ``query``.

    A record without title or authors has null ``search_text`` and the empty key ``()``.
    """
    name_columns = {
        "title_short": short_title("title"),
        "author_text": join_authors("authors"),
    }
    return (
        books.withColumns(name_columns)
        .withColumn(
            "search_text",
            evaluate_once(search_text("title_short", "author_text", settings)),
        )
        .withColumn("words", sorted_words("search_text"))
        .withColumn("query", encode_query("words"))
    )


def has_title_and_authors() -> Column:
    """Check whether a record has the title and authors required to build a search key."""
    return col("title").isNotNull() & col("authors").isNotNull()


def metadata_rejection_reason() -> Column:
    """Return the rejection reason for a record with incomplete metadata, or null if complete."""
    return (
        when(coalesce("author_text", lit("")) == "", "no_authors")
        .when(isnull("title"), "no_title")
        .when(isnull("pages"), "no_pages")
        .when(isnull("date_published"), "no_date")
    )


def key_rejection_reason() -> Column:
    """Return the rejection reason for a key that would match unrelated posts, or null if valid.

    A doubled phrase occurs when a brand, such as a magazine, is both the title and the author.
    """
    words = col("words")
    distinct_count = size(array_distinct(words))
    all_paired = forall(
        sequence(lit(1), distinct_count),
        lambda i: get(words, 2 * i - 2) == get(words, 2 * i - 1),
    )
    return when(distinct_count < MIN_DISTINCT_WORDS, "too_few_words").when(
        (size(words) == 2 * distinct_count) & all_paired, "doubled_phrase"
    )


def is_author_only() -> Column:
    """Check whether the key is only the author's name, which would match every post about them."""
    return array_distinct("words") == author_tokens("author_text")


def first_records(
    keyed_books: DataFrame, order: Order = ARRIVAL_ORDER, per: Sequence[str] = ()
) -> DataFrame:
    """Return the first complete record per key from ``with_search_keys``, including invalid keys."""
    return first_per_key(
        keyed_books.filter(metadata_rejection_reason().isNull()), [*per, "query"], order
    )


def select_catalog(
    keyed_books: DataFrame, order: Order = ARRIVAL_ORDER, per: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate the output of ``with_search_keys`` to the first complete record per valid key.

    If ``per`` is given, each group is deduplicated separately. The author-only check runs last, so
    a key's first record determines whether the key is kept.
    """
    return filter_usable_records(first_records(keyed_books, order, per))


def filter_usable_records(records: DataFrame) -> DataFrame:
    """Filter the output of ``first_records`` to rows whose key identifies a book."""
    return records.filter(key_rejection_reason().isNull() & ~is_author_only()).drop(
        "search_text", "words"
    )


def clean_catalog(
    books: DataFrame, order: Order = ARRIVAL_ORDER, per: Sequence[str] = ()
) -> DataFrame:
    """Build the catalog from raw records, preserving all input columns."""
    return select_catalog(with_search_keys(books), order, per)


def with_verdicts(
    books: DataFrame, settings: CatalogSettings = CatalogSettings()
) -> DataFrame:
    """Add ``query`` and a ``verdict`` (``kept`` or the rejection reason) to every record."""
    validated = materialize(
        with_search_keys(books, settings).select(
            *books.columns,
            when(has_title_and_authors(), col("query")).alias("query"),
            coalesce(metadata_rejection_reason(), key_rejection_reason()).alias(
                "fault"
            ),
            is_author_only().alias("author_only"),
        )
    )
    deduplicated = first_per_key(
        validated.filter(isnull("fault")), ["query"], ARRIVAL_ORDER
    ).select(
        "src_ord",
        when(col("author_only"), "author_only").otherwise("kept").alias("as_first"),
    )
    verdict = coalesce("fault", "as_first", lit("duplicate_key"))
    return validated.join(deduplicated, "src_ord", "left").select(
        *books.columns, "query", verdict.alias("verdict")
    )


def exclude_queries(df: DataFrame, excluded: DataFrame) -> DataFrame:
    """Drop rows whose ``query`` appears in ``excluded``."""
    return skew_aware_join(df, excluded.select("query"), ["query"], "left_anti")


def find_untracked_keys(keys: DataFrame, keyed_books: DataFrame) -> DataFrame:
    """Return the ``keys`` missing from the catalog of ``keyed_books``, each with a ``reason``."""
    key_status = (
        keyed_books.dropna(subset="words")
        .groupBy("query", key_rejection_reason().alias("fault"))
        .agg(bool_or(metadata_rejection_reason().isNull()).alias("complete"))
    )
    reason = coalesce(
        "fault",
        when(col("complete"), "author_only").when(
            ~col("complete"), "incomplete_metadata"
        ),
        lit("unknown_book"),
    )
    missing = exclude_queries(keys, select_catalog(keyed_books))
    return missing.join(key_status, "query", "left").select(
        *keys.columns, reason.alias("reason")
    )


def merge_catalogs(cumulative: DataFrame, catalogs: DataFrame) -> DataFrame:
    """Merge per-run catalogs into the cumulative catalog. The runs must not already be merged.

    Each key keeps the record from its earliest run, and tracks its first run, last run and run count.
    """
    record_cols = ("src_ord", "isbn", "title_short", "author_text")
    run_stats = {"first_run": col("run_id"), "last_run": col("run_id"), "runs": lit(1)}
    return (
        cumulative.unionByName(
            catalogs.withColumns(run_stats).select("query", *record_cols, *run_stats)
        )
        .groupBy("query")
        .agg(
            min_by(struct(*record_cols, "first_run"), "first_run").alias("earliest"),
            F.max("last_run").alias("last_run"),
            F.sum("runs").cast("int").alias("runs"),
        )
        .select("query", "earliest.*", "last_run", "runs")
    )
