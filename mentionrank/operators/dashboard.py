"""Compute the dashboard metrics.

``leaderboard`` has a bounded size, which makes the unpartitioned windows and the broadcast joins
in this module safe.
"""

from datetime import datetime
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    concat_ws,
    count,
    desc,
    expr,
    format_number,
    format_string,
    greatest,
    inline,
    lit,
    md5,
    row_number,
    when,
)

from mentionrank.defaults import WEEK
from mentionrank.functions.keys import resume_url, search_query
from mentionrank.functions.numbers import integer_divide
from mentionrank.functions.times import TIMESTAMP_FORMAT, format_utc, shift_timestamp
from mentionrank.operators.joins import skew_aware_join, union_batches
from mentionrank.operators.leaderboard import rank_books
from mentionrank.operators.mentions import (
    count_since_watermark,
    index_keys,
    match_posts,
)
from mentionrank.operators.ordering import first_per_key, top_per_key
from mentionrank.operators.replies import request_totals
from mentionrank.session import materialize

# Year bands: one from antiquity to 1900, then steps of 25 years up to the current year.
ANCIENT_BAND_START_YEAR = -10000
FIRST_MODERN_YEAR = 1900
BAND_YEARS = 25

AUTHORS_PER_PAGE = 15
SAMPLED_BOOKS = 25
POSTS_SHOWN = 13


def live_board(leaderboard: DataFrame, posts: DataFrame, as_of: datetime) -> DataFrame:
    """Add mentions since each book's ``watermark``, then re-rank and annotate the leaderboard."""
    with_deltas = count_since_watermark(posts, leaderboard, as_of)
    is_updated = col("delta") > 0
    since = format_utc("watermark", "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")
    note = format_string(
        "%s mentions of %s by %s since %s.", "delta", "shortened_title", "author", since
    )
    return apply_deltas(with_deltas).withColumns(
        {"is_updated": is_updated, "note": when(is_updated, note)}
    )


def refresh_board(leaderboard: DataFrame, responses: DataFrame) -> DataFrame:
    """Add the service's counts since each book's ``watermark`` and re-rank the leaderboard.

    Responses are cumulative since the watermark, so only the latest valid one per book is used.
    Responses for other books or other start times are filtered out before parsing.
    """
    leaderboard = leaderboard.withColumn(
        "request_url", resume_url("request_url", "watermark")
    )
    matched = responses.join(broadcast(leaderboard), "request_url", "left_semi")
    totals = request_totals(
        matched.withColumns({"run_id": lit(""), "kind": lit("counts")})
    )
    deltas = totals.withColumnsRenamed(
        {"total_count": "delta", "end_date": "counted_until"}
    )
    return apply_deltas(
        leaderboard.join(broadcast(deltas), "request_url", "left").fillna({"delta": 0})
    )


def apply_deltas(leaderboard: DataFrame) -> DataFrame:
    """Re-rank by batch mentions plus ``delta``. Deltas are cumulative, not incremental."""
    batch = leaderboard.withColumnsRenamed(
        {"rank": "batch_rank", "mentions": "batch_mentions"}
    )
    return rank_books(
        batch.withColumn("mentions", col("batch_mentions") + col("delta"))
    )


def aggregate_by_year(leaderboard: DataFrame) -> DataFrame:
    """Count books and sum mentions per publication year."""
    return leaderboard.groupBy("year").agg(
        count("*").alias("books"), F.sum("mentions").alias("mentions")
    )


def year_band_totals(
    leaderboard: DataFrame, current_year: int, width: int = BAND_YEARS
) -> DataFrame:
    """Sum mentions per band ``lo < year <= hi``. Empty bands get 0; other years are excluded."""
    edges = [
        ANCIENT_BAND_START_YEAR,
        *range(FIRST_MODERN_YEAR, current_year, width),
        current_year,
    ]
    band_structs = ", ".join(
        f"struct({lo} AS lo, {hi} AS hi)" for lo, hi in pairwise(edges)
    )
    bands = expr(f"array({band_structs})")
    year = col("year")
    matching_band = F.filter(bands, lambda band: (band.lo < year) & (year <= band.hi))
    zero_counts = leaderboard.sparkSession.range(0, 1, 1, 1).select(
        inline(bands), lit(0)
    )
    return (
        leaderboard.select(inline(matching_band), "mentions")
        .union(zero_counts)
        .groupBy(concat_ws(" - ", "lo", "hi").alias("band"), "lo", "hi")
        .agg(F.sum("mentions").alias("mentions"))
    )


def author_totals(
    leaderboard: DataFrame, per_page: int = AUTHORS_PER_PAGE
) -> DataFrame:
    """Rank authors by mentions and paginate them evenly, with larger pages first.

    Each page has at least ``per_page`` authors, unless there are fewer in total.
    """
    rank_window = Window.orderBy(desc("mentions"), "author")
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    num_authors = col("authors")
    offset = col("rank") - 1
    num_pages = greatest(lit(1), integer_divide(num_authors, per_page))
    base_size = integer_divide(num_authors, num_pages)
    remainder = num_authors % num_pages
    page = greatest(
        integer_divide(offset, base_size + 1),
        integer_divide(offset - remainder, base_size),
    )
    return (
        leaderboard.groupBy("author")
        .agg(F.sum("mentions").alias("mentions"))
        .withColumns(
            {
                "rank": row_number().over(rank_window),
                "authors": count("*").over(full_window),
            }
        )
        .select("author", "mentions", "rank", (page + 1).cast("int").alias("page"))
    )


def panels(leaderboard: DataFrame, catalog: DataFrame, current_year: int) -> DataFrame:
    """Build all panels from one ``live_board`` result, as ``(panel, label, position, value)``."""

    def build_panel(
        name: str, df: DataFrame, label_col: str, position: Column
    ) -> DataFrame:
        return df.select(
            lit(name).alias("panel"),
            col(label_col).cast("string").alias("label"),
            position.alias("position"),
            col("mentions").alias("value"),
        )

    def row_number_by(order_col: str) -> Column:
        return row_number().over(Window.orderBy(order_col))

    batch = leaderboard.withColumn("mentions", col("batch_mentions"))
    tracked_count = catalog.agg(
        lit("books").alias("what"), count("*").alias("mentions")
    )
    return union_batches(
        build_panel("books", leaderboard, "query", col("rank")),
        build_panel("authors", author_totals(leaderboard), "author", col("rank")),
        build_panel("years", aggregate_by_year(batch), "year", row_number_by("year")),
        build_panel(
            "bands", year_band_totals(batch, current_year), "band", row_number_by("lo")
        ),
        build_panel("tracked", tracked_count, "what", lit(1)),
    )


def caption(book_count: Column, period_end: Column) -> Column:
    """Format a caption with the number of tracked books and the seven-day reporting period."""
    start, end = (
        format_utc(ts, "MMMM d, yyyy HH:mm:ss")
        for ts in (shift_timestamp(period_end, -WEEK), period_end)
    )
    return concat(
        format_number(book_count, 0), lit(" books tracked, "), start, lit(" — "), end
    )


def get_reporting_period(catalog: DataFrame, files: DataFrame) -> DataFrame:
    """Return one row with the book count and the seven days up to the latest ``modified_at``."""
    start = shift_timestamp("period_end", -WEEK)
    end = col("period_end")
    return (
        catalog.agg(count("*").alias("books"))
        .withColumn("period_end", files.agg(F.max("modified_at")).scalar())
        .select(
            "books",
            start.alias("period_start"),
            end,
            format_utc(end, TIMESTAMP_FORMAT).alias("run_stamp"),
            caption(col("books"), end).alias("caption"),
        )
    )


def filter_original_posts(posts: DataFrame, lang: str = "en") -> DataFrame:
    """Keep posts in ``lang`` that are known to be neither retweets nor replies."""
    is_original = (col("lang") == lang) & ~col("is_retweet") & ~col("is_reply")
    return posts.filter(is_original).select(
        "post_id", "text", "created_at", "author_id"
    )


def attach_usernames(posts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add each author's ``username``; null if the account is unknown."""
    return skew_aware_join(posts, accounts, ["author_id"], "left").select(
        *posts.columns, "username"
    )


def sample_searches(
    leaderboard: DataFrame, seed: str, sample_size: int = SAMPLED_BOOKS
) -> DataFrame:
    """Sample books deterministically, adding ``sample_no`` and ``search_query``."""
    sort_hash = md5(concat(lit(seed), "query"))
    sampled = top_per_key(
        leaderboard.select("query"), [], [sort_hash, "query"], sample_size, "sample_no"
    )
    return sampled.withColumn("search_query", search_query("query"))


def select_showcase_posts(
    sample: DataFrame,
    posts: DataFrame,
    accounts: DataFrame,
    max_posts: int = POSTS_SHOWN,
) -> DataFrame:
    """Return the latest original post for the first ``max_posts`` sampled books that have one."""
    candidates = filter_original_posts(posts).dropna(subset="created_at")
    matched = match_posts(candidates, index_keys(sample.select("query", "sample_no")))
    latest_posts = first_per_key(
        matched, ["query"], [desc("created_at"), desc("post_id")]
    )
    position = row_number().over(Window.orderBy(desc("created_at"), "sample_no"))
    selected_posts = materialize(
        latest_posts.orderBy("sample_no")
        .limit(max_posts)
        .select("query", position.alias("position"), *candidates.columns)
    )
    # Prefilter with a broadcast semi-join to avoid shuffling the full accounts table.
    authors = accounts.join(broadcast(selected_posts), "author_id", "left_semi")
    return attach_usernames(selected_posts, authors)
