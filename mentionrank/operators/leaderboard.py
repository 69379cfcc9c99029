"""Build the leaderboard: filter candidates, deduplicate editions, rank books and track changes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    desc_nulls_last,
    expr,
    isnotnull,
    row_number,
    when,
)

from mentionrank.defaults import BOARD_SIZE
from mentionrank.functions.books import author_name_keys, display_title
from mentionrank.operators.exclusions import flag_blocked_authors
from mentionrank.operators.ordering import first_per_key, number_rows, top_per_key
from mentionrank.sources.schemas import BOOK_FACT

# Titles that are common words and so match nearly any post about their author.
COMMON_WORD_TITLES = ("It",)

# Catalog columns required for ranking, in addition to the join key.
BOOK_DETAILS = ("isbn", "title", "title_short", "author_text", "date_published")


def ranking_order() -> list[Column]:
    """Return the sort order for all rankings. Ties break by key, so ranks are deterministic."""
    return [desc("mentions"), asc("query")]


def join_book_details(counts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Join counts to their book details, dropping keys that are not in the catalog."""
    return counts.join(catalog.select("query", *BOOK_DETAILS), "query")


def build_book_facts(books: DataFrame) -> DataFrame:
    """Build fact rows from ``join_book_details`` output, with ``position`` by count, nulls last."""
    order_by = [desc_nulls_last("total_count"), "query"]
    facts = books.select(*[column for column in BOOK_FACT if column != "position"])
    return number_rows(facts, order_by, "position", start=1).select(*BOOK_FACT)


def filter_candidates(
    books: DataFrame,
    blocked_authors: DataFrame,
    common_titles: Sequence[str] = COMMON_WORD_TITLES,
) -> DataFrame:
    """Keep books that have a count and a year, excluding likely false-positive matches."""
    display_books = books.withColumns(
        {
            "shortened_title": display_title("title_short"),
            "mentions": col("total_count"),
        }
    )
    is_valid = isnotnull("mentions") & isnotnull("year")
    is_excluded = col("is_blocked") | col("shortened_title").isin(*common_titles)
    return (
        flag_blocked_authors(display_books, blocked_authors)
        .filter(is_valid & ~is_excluded)
        .drop("is_blocked")
    )


def dedup_editions(candidates: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Deduplicate by title and first name, then title and surname, keeping the most-mentioned row.

    Counts are not summed because one post often matches several spellings of the same name.
    """
    name_keys = author_name_keys("author")
    books = candidates.withColumns(name_keys)
    for name_key in name_keys:
        books = first_per_key(
            books, [*per, "shortened_title", name_key], ranking_order()
        )
    return books


def select_top_books(
    books: DataFrame, top_n: int = BOARD_SIZE, per: Sequence[str] = ()
) -> DataFrame:
    """Return the ``top_n`` most-mentioned books in each ``per`` group, with their ``rank``."""
    return top_per_key(books, per, ranking_order(), top_n)


def rank_books(board: DataFrame) -> DataFrame:
    """Recompute ``rank`` after mention counts change.

    The window is unpartitioned, so use this only on leaderboards, whose size is bounded.
    """
    return board.withColumn("rank", row_number().over(Window.orderBy(*ranking_order())))


def upsert_state(state: DataFrame, snapshot: DataFrame, rebuild: bool) -> DataFrame:
    """Insert the snapshot's new books into the serving state and recompute ranks.

    Existing books keep their stored values. With ``rebuild``, the snapshot replaces the state.
    """
    if rebuild:
        return rank_books(snapshot)
    return rank_books(state.unionByName(snapshot.join(state, "query", "left_anti")))


def compute_rank_changes(boards: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute each book's rank change between consecutive runs; ``runs`` lists every ``run_id``.

    Each ranked book produces two rows: one for its own run and one for the next. Every window
    partition has at most one row per run.
    """
    runs = runs.withColumn("run_no", row_number().over(Window.orderBy("run_id")))
    stacked_ranks = expr(
        "stack(2, run_no, rank, NULL, run_no + 1, NULL, rank) AS (run_no, rank, previous_rank)"
    )
    rank_history = (
        boards.join(runs, "run_id")
        .select("query", stacked_ranks)
        .groupBy("query", "run_no")
        .agg(F.max("rank").alias("rank"), F.max("previous_rank").alias("previous_rank"))
    )
    run_no = col("run_no")
    rank = col("rank")
    previous_rank = col("previous_rank")
    history_window = Window.partitionBy("query").orderBy("run_no")
    movement = (
        when(rank.isNull(), "dropped")
        .when(rank < previous_rank, "up")
        .when(rank > previous_rank, "down")
        .when(rank == previous_rank, "same")
        .when(F.min(run_no).over(history_window) < run_no, "returning")
        .otherwise("new")
    )
    streak_start = F.max(when(previous_rank.isNull(), run_no)).over(history_window)
    streak = when(rank.isNull(), 0).otherwise(run_no - streak_start + 1)
    return (
        rank_history.withColumns({"movement": movement, "streak": streak})
        .join(runs.filter(run_no > 1), "run_no")
        .select("run_id", "query", "rank", "previous_rank", "movement", "streak")
    )
