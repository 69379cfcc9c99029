"""Match posts to search keys and count the matches.

A post mentions a key if it contains all the key's words, in any order. Posts may be delivered more
than once; they are deduplicated after matching, when there are few rows and no text to shuffle.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    sort_array,
    stack,
    window,
)

from mentionrank.defaults import COUNTS_URL, WEEK
from mentionrank.functions.keys import query_words, request_url
from mentionrank.functions.text import word_set
from mentionrank.functions.times import HOUR, in_period, shift_timestamp
from mentionrank.operators.containment import WordIndex


def index_keys(keys: DataFrame) -> WordIndex:
    """Build a word index from a table with one row per ``query``, preserving its other columns."""
    return WordIndex.build(keys, query_words("query"))


def match_posts(posts: DataFrame, index: WordIndex) -> DataFrame:
    """Join posts to the keys they mention, keeping duplicate posts and both sides' columns."""
    return index.match(posts, "post_id", word_set("text"))


def find_mentions(
    posts: DataFrame, index: WordIndex, *extra_cols: Column | str
) -> DataFrame:
    """Return one row per post and mentioned key: ``post_id``, ``query`` and ``extra_cols``."""
    return match_posts(posts, index).select("post_id", "query", *extra_cols).distinct()


def count_mentions(
    posts: DataFrame,
    index: WordIndex,
    output_col: str = "mentions",
    where: Column | None = None,
) -> DataFrame:
    """Count the distinct posts that mention each indexed key, returning 0 for unmatched keys.

    The ``where`` predicate may reference both post and key columns.
    """
    matches = match_posts(posts, index)
    if where is not None:
        matches = matches.filter(where)
    counts = matches.groupBy("query").agg(count_distinct("post_id").alias(output_col))
    return index.keys.join(counts, "query", "left").withColumn(
        output_col, coalesce(output_col, lit(0))
    )


def filter_posts_by_week(posts: DataFrame, week_end: datetime) -> DataFrame:
    """Keep posts created in the seven days before ``week_end``, regardless of arrival time."""
    return posts.filter(in_period(col("created_at"), week_end, WEEK))


def count_weekly_mentions(
    posts: DataFrame, keys: DataFrame, week_end: datetime, endpoint: str = COUNTS_URL
) -> DataFrame:
    """Count each key's mentions in one week, using the same columns as service-reported counts."""
    counts = count_mentions(
        filter_posts_by_week(posts, week_end), index_keys(keys), "total_count"
    )
    return add_report_columns(counts, week_end, endpoint)


def add_report_columns(
    counts: DataFrame, week_end: datetime, endpoint: str = COUNTS_URL
) -> DataFrame:
    """Add the ``request_url`` and the period under which the service would report each count."""
    return counts.withColumns(
        {
            "request_url": request_url("query", endpoint),
            "start_date": lit(week_end - WEEK),
            "end_date": lit(week_end),
        }
    )


def count_since_watermark(
    posts: DataFrame, keys: DataFrame, as_of: datetime
) -> DataFrame:
    """Add ``delta``: each key's mention count from its ``watermark`` to ``as_of`` (exclusive)."""
    index = index_keys(keys)
    created_at = col("created_at")
    # Filtering on the earliest watermark lets the scan skip all older posts.
    min_watermark = index.keys.agg(F.min("watermark")).scalar()
    recent_posts = posts.filter(
        (created_at >= min_watermark) & (created_at < lit(as_of))
    )
    return count_mentions(
        recent_posts, index, "delta", where=created_at >= col("watermark")
    )


def count_mentions_by_bucket(
    mentions: DataFrame, bucket_duration: timedelta = HOUR
) -> DataFrame:
    """Count deduplicated mentions per key and tumbling event-time window (batch or streaming)."""
    bucket = window("created_at", f"{int(bucket_duration.total_seconds())} seconds")
    return (
        mentions.groupBy("query", bucket)
        .agg(count("*").alias("post_count"))
        .select(
            "query",
            col("window.start").alias("start_date"),
            col("window.end").alias("end_date"),
            "post_count",
        )
    )


def count_rolling_mentions(mentions: DataFrame) -> DataFrame:
    """Count deduplicated mentions per key in the week before each UTC midnight.

    Supports batch and streaming input. A daily sliding window would replicate every mention seven
    times before the shuffle. Seven consecutive windows fit within 13 days, so they are aggregated
    as columns of one row and then unpivoted. A mention falls into at most two 13-day windows.
    """
    outer_window = window(
        "created_at", f"{2 * WEEK.days - 1} days", f"{WEEK.days} days"
    )
    created_at = col("created_at")
    count_exprs, stack_args = [], []
    for day in range(WEEK.days):
        start = shift_timestamp("window.start", timedelta(days=day))
        end = shift_timestamp(start, WEEK)
        count_exprs.append(
            count_if((created_at >= start) & (created_at < end)).alias(
                f"from_day_{day}"
            )
        )
        stack_args += [end, f"from_day_{day}"]
    return (
        mentions.select(outer_window, "query", "created_at")
        .groupBy("window", "query")
        .agg(*count_exprs)
        .select(
            "query", stack(lit(WEEK.days), *stack_args).alias("window_end", "mentions")
        )
        .filter(col("mentions") > 0)
    )


def mention_sets(posts: DataFrame, index: WordIndex) -> DataFrame:
    """Aggregate posts by the keys they mention into ``set_id``, sorted ``queries`` and ``posts``.

    Any multi-key count can be computed from this table, in which a million posts about one
    bestseller collapse to a single row. A set's size is bounded by the keys one post can mention.
    """
    return (
        match_posts(posts, index)
        .groupBy("post_id")
        .agg(sort_array(collect_set("query")).alias("queries"))
        .groupBy("queries")
        .agg(F.min("post_id").alias("set_id"), count("*").alias("posts"))
    )


def explode_mention_sets(sets: DataFrame) -> DataFrame:
    """Explode ``mention_sets`` output into one row per set and ``query``."""
    return sets.select("set_id", "posts", explode("queries").alias("query"))


def count_posts_per_key(sets: DataFrame, output_col: str = "mentions") -> DataFrame:
    """Count posts per key from ``mention_sets`` output. Keys with no posts are omitted."""
    return (
        explode_mention_sets(sets)
        .groupBy("query")
        .agg(F.sum("posts").alias(output_col))
    )
