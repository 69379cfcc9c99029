"""Parse ingested API responses into tables."""

from pyspark.sql import DataFrame, SparkSession

from mentionrank.operators import replies
from mentionrank.sources.datasets import resolve_run_stamp
from mentionrank.sources.inputs import Inputs
from mentionrank.sources.lake import Lake


def route_responses(
    spark: SparkSession,
    input_dir: str,
    lake_dir: str | None = None,
    run_stamp: str | None = None,
) -> DataFrame:
    """Route valid, rate-limited and error responses to separate partitions."""
    routed_df = replies.with_routes(Inputs(spark, input_dir).read("api_responses"))
    published_df = Lake(spark, lake_dir).routed_replies.publish(
        routed_df, resolve_run_stamp(run_stamp)
    )
    return published_df.select(
        "response_id", "kind", "request_url", "route", "retry_at"
    )


def parse_count_responses(spark: SparkSession, input_dir: str) -> DataFrame:
    """Explode count responses into one row per time bucket."""
    responses = Inputs(spark, input_dir).spread("api_responses")
    return replies.explode_count_buckets(responses).drop("received_at")


def sum_count_buckets(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sum the buckets of each request's latest valid response, to avoid double-counting retries."""
    return replies.request_totals(Inputs(spark, input_dir).spread("api_responses"))


def parse_search_responses(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the first post and its author's username from each search response."""
    return replies.parse_first_search_hits(
        Inputs(spark, input_dir).read("api_responses")
    )
