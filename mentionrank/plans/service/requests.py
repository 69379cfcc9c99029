"""Queue count requests and track their status."""

from pyspark.sql import DataFrame, SparkSession

from mentionrank.defaults import MAX_RETAINED_PACKS, CatalogSettings
from mentionrank.operators import packing, request_queue
from mentionrank.operators.catalog import ARRIVAL_ORDER
from mentionrank.operators.group_testing import best_packs
from mentionrank.operators.ordering import filter_latest_run
from mentionrank.plans import views
from mentionrank.session import materialize, run_concurrently
from mentionrank.sources.datasets import resolve_run_stamp
from mentionrank.sources.inputs import Inputs
from mentionrank.sources.lake import Lake
from mentionrank.sources.schemas import BOOK_REQUEST, UNANSWERED_REQUEST


def plan_count_requests(
    spark: SparkSession,
    input_dir: str,
    lake_dir: str | None = None,
    run_stamp: str | None = None,
    settings: CatalogSettings = CatalogSettings(),
) -> DataFrame:
    """Pack the catalog's keys into as few count requests as the service's length limit allows.

    The requests overwrite the pack stage's work table, so reruns do not queue duplicates.
    """
    keys = views.catalog(Inputs(spark, input_dir, settings)).select(
        "query", *ARRIVAL_ORDER
    )
    requests = packing.pack_requests(
        packing.pack_queries(keys, ARRIVAL_ORDER), settings.endpoint
    )
    return Lake(spark, lake_dir).pack_requests.publish(
        requests, resolve_run_stamp(run_stamp)
    )


def explode_pack_requests(spark: SparkSession, input_dir: str) -> DataFrame:
    """Explode each queued pack request into one request per book."""
    packs = request_queue.get_pack_messages(
        Inputs(spark, input_dir).read("count_requests")
    )
    book_requests = request_queue.explode_packs(packs)
    return book_requests.select("message_id", "pos", "run_id", "query", "request_url")


def select_top_packs(
    spark: SparkSession,
    input_dir: str,
    lake_dir: str | None = None,
    run_stamp: str | None = None,
    max_packs: int = MAX_RETAINED_PACKS,
) -> DataFrame:
    """Rank each run's packs by ingested count and queue book requests for the top ``max_packs``."""
    inputs = Inputs(spark, input_dir)
    messages = inputs.read("count_requests")
    responses = inputs.spread("api_responses")
    totals = request_queue.get_stage_request_totals(messages, responses, "pack")
    pack_counts = totals.withColumnRenamed("total_count", "pack_count")
    top_packs = best_packs(pack_counts, max_packs, tie="request_url", per=["run_id"])
    top_packs = materialize(
        top_packs.select("run_id", "rank", "request_url", "pack_count")
    )
    book_requests = (
        request_queue.explode_packs(top_packs).select(*BOOK_REQUEST).distinct()
    )
    Lake(spark, lake_dir).book_requests.publish(
        book_requests, resolve_run_stamp(run_stamp)
    )
    return top_packs


def pending_requests(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the requests without a successful response, per run and stage."""
    inputs = Inputs(spark, input_dir)
    return request_queue.summarize_backlog(
        inputs.read("count_requests"), inputs.read("api_responses")
    )


def retry_requests(
    spark: SparkSession,
    input_dir: str,
    lake_dir: str | None = None,
    run_stamp: str | None = None,
) -> DataFrame:
    """Recover an interrupted counting run: requeue retryable requests and dead-letter failures."""
    inputs = Inputs(spark, input_dir)
    lake = Lake(spark, lake_dir)
    stamp = resolve_run_stamp(run_stamp)
    retry_plan = request_queue.plan_retries(
        inputs.read("count_requests"), inputs.read("api_responses")
    )
    retry_plan = materialize(retry_plan.select(*UNANSWERED_REQUEST))
    run_concurrently(
        spark,
        lambda: lake.retries.publish(retry_plan.filter("action = 'retry'"), stamp),
        lambda: lake.dead_letters.publish(
            retry_plan.filter("action = 'dead_letter'"), stamp
        ),
    )
    return retry_plan


def resume_requests(
    spark: SparkSession, input_dir: str, settings: CatalogSettings = CatalogSettings()
) -> DataFrame:
    """Resume each single-book request of the latest run from its watermark."""
    inputs = Inputs(spark, input_dir, settings)
    requests = filter_latest_run(inputs.read("count_requests")).filter("stage = 'book'")
    return request_queue.resume_from_watermarks(requests, views.latest_counts(inputs))
