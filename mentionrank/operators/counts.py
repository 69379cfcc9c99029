"""Deduplicate, reconcile and analyse the seven-day counts reported by the counting service."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    desc,
    expr,
    greatest,
    inline,
    lit,
    percentile_approx,
)

from mentionrank.defaults import COUNTS_URL
from mentionrank.functions.keys import query_from_url, url_argument
from mentionrank.operators.mentions import find_mentions, index_keys
from mentionrank.operators.ordering import (
    first_per_key,
    filter_latest_run,
    running_aggregate,
    split_hot_keys,
)


def newest_first() -> list[Column]:
    """Return the sort order for deduplicating a request's counts, latest first."""
    return [desc("start_date"), desc("end_date"), desc("total_count"), desc("run_id")]


def readings(counts: DataFrame, endpoint: str = COUNTS_URL) -> DataFrame:
    """Keep the latest count per run and request and add its ``query``. Retries are never summed."""
    deduplicated = first_per_key(counts, ["run_id", "request_url"], newest_first())
    return deduplicated.withColumn("query", query_from_url("request_url", endpoint))


def latest_counts(counts: DataFrame, endpoint: str = COUNTS_URL) -> DataFrame:
    """Return the deduplicated counts of the latest run."""
    return readings(filter_latest_run(counts), endpoint)


def watermarks(latest: DataFrame) -> DataFrame:
    """Return each key of ``latest_counts`` with its ``watermark``, the end of its batch period."""
    return latest.dropna(subset="query").select(
        "query", col("end_date").alias("watermark")
    )


def counted_keys(counts: DataFrame) -> DataFrame:
    """Return the distinct keys counted in any run."""
    return counts.select(url_argument("request_url").alias("query")).distinct()


def reconcile(counts: DataFrame, posts: DataFrame) -> DataFrame:
    """Compare each period's reported count with a count recomputed from the posts.

    A range join of mentions to periods would fan out a popular key's posts across its reports.
    Instead, period boundaries are unioned into the key's timeline, and the count is the difference
    between their running totals. Only hot keys' timelines are split into ranges; the others are
    summed in a single shuffle.
    """
    period_cols = ["request_url", "start_date", "end_date", "service_count"]
    boundary_expr = expr("stack(2, start_date, -1, end_date, 1) AS (at, sign)")
    boundaries = (
        counts.groupBy("request_url", "start_date", "end_date")
        .agg(F.max("total_count").alias("service_count"))
        .select(
            *period_cols,
            url_argument("request_url").alias("query"),
            lit(0).alias("posts"),
            boundary_expr,
        )
    )
    mentions = find_mentions(
        posts.dropna(subset="created_at"),
        index_keys(counted_keys(counts)),
        "created_at",
    ).select("query", col("created_at").alias("at"), "post_id", lit(1).alias("posts"))

    # Boundaries have posts = 0 and sort first, so their totals include only strictly earlier posts.
    timeline = boundaries.unionByName(mentions, allowMissingColumns=True)
    order_cols = ["at", "posts"]
    hot_rows, other_rows = split_hot_keys(timeline, ["query"])
    # Only hot keys need tie-breakers, so rows with the same timestamp can be split across ranges.
    hot_totals = running_aggregate(
        hot_rows,
        ["query"],
        [*order_cols, "post_id", "start_date", "end_date"],
        "posts",
        F.sum,
    )
    other_totals = running_aggregate(
        other_rows.drop("post_id"),
        ["query"],
        order_cols,
        "posts",
        F.sum,
        hot_keys=False,
    )
    return (
        other_totals.unionByName(hot_totals.drop("post_id"))
        .dropna(subset="sign")
        .groupBy(*period_cols)
        .agg(greatest(F.sum(col("sign") * col("posts")), lit(0)).alias("post_count"))
        .withColumn("difference", col("service_count") - col("post_count"))
    )


def detect_spikes(
    counts: DataFrame,
    min_mentions: int = 10,
    factor: int = 3,
    min_prior_runs: int = 2,
    endpoint: str = COUNTS_URL,
) -> DataFrame:
    """Return counts that reach both ``min_mentions`` and ``factor`` times the key's prior mean.

    A key needs at least ``min_prior_runs`` earlier counts. The window holds one row per run.
    """
    prior_window = (
        Window.partitionBy("query")
        .orderBy("run_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    mentions = col("mentions").cast("decimal(20, 0)")
    runs = col("earlier_runs")
    total = col("earlier_total")
    return (
        readings(counts, endpoint)
        .select("run_id", "query", col("total_count").alias("mentions"))
        .dropna()
        .withColumns(
            {
                "earlier_runs": count("*").over(prior_window).cast("int"),
                "earlier_total": F.sum(mentions).over(prior_window),
            }
        )
        .filter(
            (mentions >= min_mentions)
            & (runs >= min_prior_runs)
            & (mentions * runs >= total * factor)
        )
        .withColumn("earlier_mean", total.cast("double") / runs)
        .drop("earlier_total")
    )


def count_quantiles(
    counts: DataFrame, percentiles: Sequence[int], accuracy: int = 10_000
) -> DataFrame:
    """Estimate percentiles of each run's counts, within relative rank error ``1 / accuracy``."""
    estimates = percentile_approx(
        "total_count", [p / 100 for p in percentiles], accuracy
    )
    return (
        readings(counts)
        .dropna(subset="total_count")
        .groupBy("run_id")
        .agg(count("*").alias("books"), estimates.alias("total_count"))
        .withColumn("percent", lit(list(percentiles)))
        .select("run_id", "books", inline(arrays_zip("percent", "total_count")))
        .select("run_id", "percent", "books", "total_count")
    )
