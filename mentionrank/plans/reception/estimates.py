"""Approximate analyses that accept a known error to reduce memory use or input size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from mentionrank.operators import estimates
from mentionrank.operators.counts import count_quantiles
from mentionrank.plans import views
from mentionrank.sources.inputs import Inputs


def approx_book_reach(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the number of distinct accounts mentioning each book per week."""
    inputs = Inputs(spark, input_dir)
    return estimates.estimate_weekly_reach(
        inputs.spread("posts"), views.build_counted_key_index(inputs)
    )


def approx_top_books(
    spark: SparkSession, input_dir: str, min_share: float = 0.002
) -> DataFrame:
    """Find heavy hitters with at least ``min_share`` of all mentions, without a counter per book."""
    inputs = Inputs(spark, input_dir)
    return estimates.find_heavy_hitters(
        inputs.spread("posts"), views.build_counted_key_index(inputs), min_share
    )


def approx_count_quantiles(
    spark: SparkSession, input_dir: str, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of each run's book counts to choose thresholds for the second stage."""
    return count_quantiles(Inputs(spark, input_dir).read("book_counts"), percentiles)


def sampled_mention_estimates(
    spark: SparkSession, input_dir: str, downsample_factor: int = 10
) -> DataFrame:
    """Estimate each book's mentions from a sample of the posts, simulating a sampled feed."""
    inputs = Inputs(spark, input_dir)
    return estimates.estimate_from_sample(
        inputs.read("posts"), views.build_counted_key_index(inputs), downsample_factor
    )
