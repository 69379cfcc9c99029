"""Count mentions by pack to meet the service's rate limit, and evaluate request cost and recall."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, raise_error

from mentionrank.defaults import COUNTS_URL, MAX_RETAINED_PACKS, WEEK_END
from mentionrank.functions.keys import query_from_url, request_url
from mentionrank.operators import group_testing
from mentionrank.operators.mentions import (
    add_report_columns,
    count_posts_per_key,
    filter_posts_by_week,
)
from mentionrank.plans import views
from mentionrank.session import materialize
from mentionrank.sources.datasets import resolve_run_stamp, content_hash
from mentionrank.sources.inputs import Inputs
from mentionrank.sources.lake import Lake


def _build_weekly_mention_sets(
    inputs: Inputs, packs: DataFrame, week_end: datetime
) -> DataFrame:
    return group_testing.build_pack_mention_sets(
        filter_posts_by_week(inputs.spread("posts"), week_end), packs
    )


def count_pack_mentions(
    spark: SparkSession, input_dir: str, week_end: datetime = WEEK_END
) -> DataFrame:
    """For each pack in the latest run, count the week's posts that mention any of its books."""
    inputs = Inputs(spark, input_dir)
    packs = materialize(views.load_queued_packs(inputs))
    return group_testing.count_posts_per_pack(
        packs, _build_weekly_mention_sets(inputs, packs, week_end)
    )


def two_stage_counts(
    spark: SparkSession,
    input_dir: str,
    lake_dir: str | None = None,
    run_stamp: str | None = None,
    week_end: datetime = WEEK_END,
    keep: int = MAX_RETAINED_PACKS,
) -> DataFrame:
    """Run the counting job: count mentions per pack, then per book in the top ``keep`` packs.

    Posts are matched once and the matches are stored under the run stamp. Both stages read those
    matches, so they stay consistent across restarts unless the week or queued keys change. All
    later writes overwrite their table, so they are idempotent.
    """
    inputs = Inputs(spark, input_dir)
    lake = Lake(spark, lake_dir)
    stamp = resolve_run_stamp(run_stamp)
    packs = materialize(views.load_queued_packs(inputs))
    counts = _run_two_stage_count(inputs, lake, packs, stamp, week_end, keep)
    return lake.latest_book_counts.publish(counts, stamp)


def count_queued_packs(
    spark: SparkSession,
    input_dir: str,
    lake_dir: str,
    week_end: datetime = WEEK_END,
    keep: int = MAX_RETAINED_PACKS,
    endpoint: str = COUNTS_URL,
) -> DataFrame:
    """Run the two-stage count on the packs that the catalog job published to the lake.

    Counts are published under that job's run stamp. ``endpoint`` must match the one it used.
    """
    inputs = Inputs(spark, input_dir)
    lake = Lake(spark, lake_dir)
    version = lake.pack_requests.require()
    run_params = (inputs.folder, version.name, week_end, keep, endpoint)
    if not lake.latest_book_counts.is_current(version.label, run_params):
        endpoint_error = raise_error(
            lit(f"the queued packs are not addressed to {endpoint}")
        )
        keys = coalesce(query_from_url("request_url", endpoint), endpoint_error)
        packs = lake.pack_requests.read(version).select(
            col("pack_no").alias("message_id"),
            lit(version.label).alias("run_id"),
            # Keys are parsed after the first "=", so drop the endpoint, which may contain several.
            request_url(keys, "=").alias("request_url"),
        )
        counts = _run_two_stage_count(
            inputs, lake, packs, version.label, week_end, keep, endpoint
        )
        lake.latest_book_counts.publish(counts, version.label, run_params)
    return lake.latest_book_counts.read()


def _run_two_stage_count(
    inputs: Inputs,
    lake: Lake,
    packs: DataFrame,
    stamp: str,
    week_end: datetime,
    keep: int,
    endpoint: str = COUNTS_URL,
) -> DataFrame:
    run_params = (inputs.folder, week_end, content_hash(packs))
    mention_sets = lake.mention_sets.resume(
        stamp, run_params, lambda: _build_weekly_mention_sets(inputs, packs, week_end)
    )
    pack_counts = lake.latest_pack_counts.publish(
        group_testing.count_posts_per_pack(packs, mention_sets), stamp
    )

    top_packs = packs.join(group_testing.best_packs(pack_counts, keep), "message_id")
    book_requests = add_report_columns(
        group_testing.get_distinct_pack_keys(top_packs, "run_id"), week_end, endpoint
    )
    published_requests = lake.book_requests.publish(book_requests, stamp)
    counts = published_requests.join(
        count_posts_per_key(mention_sets, "total_count"), "query", "left"
    ).fillna(0)
    return add_report_columns(counts, week_end, endpoint)


def two_stage_recall(
    spark: SparkSession,
    input_dir: str,
    week_end: datetime = WEEK_END,
    cut_offs: Sequence[int] = (10, 100, 1000),
) -> DataFrame:
    """Report the request cost and recall of top books for each cutoff on retained packs."""
    inputs = Inputs(spark, input_dir)
    packs = materialize(views.load_queued_packs(inputs))
    return group_testing.compute_recall_by_cutoff(
        packs, _build_weekly_mention_sets(inputs, packs, week_end), cut_offs
    )


def adaptive_pack_splitting(
    spark: SparkSession,
    input_dir: str,
    week_end: datetime = WEEK_END,
    min_mentions: int = 10,
) -> DataFrame:
    """List the requests that isolate each book with at least ``min_mentions`` by pack bisection."""
    inputs = Inputs(spark, input_dir)
    packs = materialize(views.load_queued_packs(inputs))
    return group_testing.bisect_high_count_packs(
        packs, _build_weekly_mention_sets(inputs, packs, week_end), min_mentions
    )
