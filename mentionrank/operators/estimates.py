"""Approximate mention statistics with sketches and samples when exact ones are too expensive."""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    xxhash64,
)

from mentionrank.functions.times import week_start
from mentionrank.operators.containment import WordIndex
from mentionrank.operators.mentions import count_mentions, find_mentions

# HyperLogLog with 2^14 registers has a standard error of 0.8%, and is compact at low cardinality.
_REACH_SKETCH_BITS = 14


def estimate_weekly_reach(posts: DataFrame, index: WordIndex) -> DataFrame:
    """Count exact mentions and approximate distinct accounts per key and UTC week."""
    valid_posts = posts.dropna(subset=["created_at", "author_id"])
    approx_accounts = hll_sketch_estimate(
        hll_sketch_agg("author_id", _REACH_SKETCH_BITS)
    )
    return (
        find_mentions(
            valid_posts,
            index,
            "author_id",
            week_start("created_at").alias("week_start"),
        )
        .groupBy("query", "week_start")
        .agg(count("*").alias("mentions"), approx_accounts.alias("accounts"))
    )


def find_heavy_hitters(
    posts: DataFrame, index: WordIndex, support: float = 0.002
) -> DataFrame:
    """Find all keys whose share of mentions is at least ``support``, and none below half of that.

    A frequent-items sketch tracks a fixed number of keys regardless of catalog size. It is sized
    to keep its error below a quarter of ``support``, with the threshold midway between the bounds.
    """
    top_k = expr(f"approx_top_k(query, {ceil(2 / support)}, {ceil(16 / support)})")
    return (
        find_mentions(posts, index)
        .agg(top_k.alias("top"), count("*").alias("total"))
        .select("total", inline("top").alias("query", "mentions"))
        .filter(col("mentions") >= col("total") * 0.75 * support)
        .drop("total")
    )


def estimate_from_sample(
    posts: DataFrame, index: WordIndex, sampling_factor: int = 10, seed: int = 0
) -> DataFrame:
    """Count each key's mentions in one in ``sampling_factor`` posts and scale up to an estimate.

    Sampling hashes the post ID, so it is deterministic across reruns and duplicate deliveries.
    """
    sampled_posts = posts.filter(
        xxhash64("post_id", lit(seed)) < (1 << 64) // sampling_factor - (1 << 63) - 1
    )
    counts = count_mentions(sampled_posts, index, "sampled")
    return counts.withColumn("estimate", col("sampled") * sampling_factor)
