"""Reconcile count requests with responses and publish due requests for an external client."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, lit

from mentionrank.defaults import MAX_RETAINED_PACKS, CatalogSettings
from mentionrank.functions.keys import query_from_url
from mentionrank.operators import request_queue
from mentionrank.operators.group_testing import best_packs
from mentionrank.operators.joins import skew_aware_join
from mentionrank.plans.catalog.jobs import catalog_job
from mentionrank.plans.leaderboard.jobs import rank_and_publish, warn_on_backlog
from mentionrank.sources.datasets import resolve_run_stamp
from mentionrank.sources.inputs import Inputs
from mentionrank.sources.lake import Lake
from mentionrank.sources.schemas import BOARD
from mentionrank.sources.service import RateLimit

log = logging.getLogger(__name__)

_REQUEST = ["run_id", "request_url"]


def fetch_service_replies(
    spark: SparkSession,
    input_dir: str,
    lake_dir: str | None = None,
    run_stamp: str | None = None,
    limit: RateLimit = RateLimit(),
    attempts: int = 1,
) -> DataFrame:
    """Ingest responses to the queued count requests and acknowledge completed messages.

    Responses in ``api_responses`` are ingested first, without duplicates. A message is acknowledged
    only after its response is stored. Pending messages are assigned a rate-limited batch (``wave``),
    and their requests are deduplicated and published to ``work/due_requests``. Timeouts and server
    errors are no longer retried once a request has been tried ``attempts`` times.
    """
    inputs = Inputs(spark, input_dir)
    lake = Lake(spark, lake_dir)
    stamp = resolve_run_stamp(run_stamp)
    messages = inputs.read("count_requests")
    responses, due_requests = _ingest_replies(
        inputs, lake, messages, stamp, limit, attempts
    )
    acks = skew_aware_join(
        request_queue.acknowledge(messages, responses, attempts),
        due_requests,
        _REQUEST,
        "left",
    )
    return lake.acknowledgements.publish(acks, stamp)


def leaderboard_via_service(
    spark: SparkSession,
    input_dir: str,
    lake_dir: str,
    run_stamp: str,
    limit: RateLimit = RateLimit(),
    max_packs: int = MAX_RETAINED_PACKS,
    settings: CatalogSettings = CatalogSettings(),
    attempts: int = 3,
) -> DataFrame:
    """Run the batch layer end to end using counts from the remote service instead of local posts.

    Runs the catalog job, requests counts for all packs and then for each book in the top
    ``max_packs`` packs, and publishes the ranking. An external client sends ``work/due_requests`` and
    appends to ``api_responses``. A rerun with the same stamp advances as far as the available
    responses allow. While any request is due, no leaderboard is published and the result is empty.
    """
    inputs = Inputs(spark, input_dir)
    lake = Lake(spark, lake_dir)
    stamp = resolve_run_stamp(run_stamp)
    if not lake.pack_requests.is_current(stamp, made_with=(inputs.folder, settings)):
        catalog_job(spark, input_dir, lake.root, stamp, settings)

    def run_count_stage(requests: DataFrame, stage: str) -> DataFrame | None:
        message_cols = {
            "run_id": lit(stamp),
            "stage": lit(stage),
            "sent_at": current_timestamp(),
        }
        messages = requests.withColumns(message_cols)
        responses, due_requests = _ingest_replies(
            inputs, lake, messages, stamp, limit, attempts
        )
        if pending_count := due_requests.count():
            log.warning(
                "Run %s waits for the replies to %d %s requests",
                stamp,
                pending_count,
                stage,
            )
            return None
        responses = responses.filter(col("run_id") == stamp)
        warn_on_backlog(messages, responses)
        return request_queue.get_stage_request_totals(messages, responses, stage)

    empty_board = lake.latest_board.empty().select(*BOARD, "isbn")
    pack_totals = run_count_stage(
        lake.pack_requests.read(lake.pack_requests.require(stamp)), "pack"
    )
    if pack_totals is None:
        return empty_board
    top_packs = best_packs(
        pack_totals.withColumnRenamed("total_count", "pack_count"),
        max_packs,
        "request_url",
    )
    book_totals = run_count_stage(
        lake.book_requests.publish(request_queue.explode_packs(top_packs), stamp),
        "book",
    )
    if book_totals is None:
        return empty_board
    counts = book_totals.withColumn(
        "query", query_from_url("request_url", settings.endpoint)
    )
    counts = lake.latest_book_counts.publish(counts, stamp)
    catalog = lake.tracked_books.read(stamp)
    return rank_and_publish(inputs, lake, counts, catalog, stamp)


def _ingest_replies(
    inputs: Inputs,
    lake: Lake,
    messages: DataFrame,
    run_stamp: str,
    limit: RateLimit,
    attempts: int,
) -> tuple[DataFrame, DataFrame]:
    """Ingest new responses to ``messages``; return all responses and the published due requests."""
    response_table = lake.fetched_replies
    matched_responses = skew_aware_join(
        inputs.read("api_responses"), messages.distinct(), _REQUEST, "left_semi"
    )
    response_table.append(
        matched_responses.join(response_table.read(), "response_id", "left_anti")
    )
    responses = response_table.read()
    due_requests = request_queue.due_requests(
        messages, responses, limit.per_wave, attempts
    )
    return responses, lake.due_requests.publish(due_requests, run_stamp)
