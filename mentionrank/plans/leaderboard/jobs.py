"""Rank books by weekly mentions and publish the leaderboard."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, split, when

from mentionrank.defaults import MAX_RETAINED_PACKS, WEEK_END, CatalogSettings
from mentionrank.functions.keys import KEY_SEPARATOR, query_from_url
from mentionrank.operators import discovery, leaderboard, request_queue
from mentionrank.operators.catalog import select_catalog, with_search_keys
from mentionrank.operators.mentions import count_weekly_mentions
from mentionrank.operators.ordering import filter_latest_run
from mentionrank.plans import views
from mentionrank.plans.catalog.jobs import catalog_job
from mentionrank.plans.counting.mentions import export_counts
from mentionrank.plans.counting.packs import count_queued_packs
from mentionrank.session import materialize, run_concurrently
from mentionrank.sources.datasets import resolve_run_stamp
from mentionrank.sources.exchange import register_table
from mentionrank.sources.inputs import Inputs
from mentionrank.sources.lake import Lake
from mentionrank.sources.schemas import BOARD

log = logging.getLogger(__name__)

LATEST_FACTS_TABLE = "mentionrank_latest_facts"

_CANDIDATE = ("query", "shortened_title", "author", "year", "mentions")


def weekly_leaderboard(
    spark: SparkSession,
    input_dir: str,
    lake_dir: str | None = None,
    run_stamp: str | None = None,
    published_at: datetime | None = None,
    settings: CatalogSettings = CatalogSettings(),
) -> DataFrame:
    """Publish the 100 most-mentioned books based on the latest ingested counts.

    Also publishes the watermarks, catalog and joined facts for the dashboard and speed layer. The
    leaderboard is published last, so once it is visible, the other outputs exist under its run stamp.
    """
    inputs = Inputs(spark, input_dir, settings)
    lake = Lake(spark, lake_dir)
    stamp = resolve_run_stamp(run_stamp)
    _, counts, catalog = run_concurrently(
        spark,
        lambda: warn_on_backlog(
            inputs.read("count_requests"), inputs.read("api_responses")
        ),
        lambda: materialize(views.latest_counts(inputs)),
        lambda: lake.served_catalog.publish(views.catalog(inputs), stamp),
    )
    books = materialize(leaderboard.join_book_details(counts, catalog))
    *_, board = run_concurrently(
        spark,
        lambda: export_counts(lake, counts, stamp),
        lambda: _store_facts(lake, books, stamp),
        lambda: lake.boards.write(views.build_leaderboard(inputs, books), stamp),
    )
    return _publish_board(lake, board, stamp, (), published_at).select(*BOARD)


def chain_weekly_jobs(
    spark: SparkSession,
    input_dir: str,
    lake_dir: str | None = None,
    run_stamp: str | None = None,
    week_end: datetime = WEEK_END,
    max_packs: int = MAX_RETAINED_PACKS,
    settings: CatalogSettings = CatalogSettings(),
) -> DataFrame:
    """Run the catalog, counting and leaderboard jobs in order, each reading the upstream output.

    Each job's final output records its lineage. A rerun with the same run stamp resumes at the
    first job that is incomplete or whose parameters or input version have changed.
    The result includes each ranked book's pack and that pack's count.
    """
    inputs = Inputs(spark, input_dir)
    lake = Lake(spark, lake_dir)
    stamp = resolve_run_stamp(run_stamp)
    if not lake.pack_requests.is_current(stamp, made_with=(inputs.folder, settings)):
        catalog_job(spark, input_dir, lake.root, stamp, settings)
    count_queued_packs(
        spark, input_dir, lake.root, week_end, max_packs, settings.endpoint
    )
    board = rank_stored_counts(spark, input_dir, lake.root)

    keys = split(query_from_url("request_url", settings.endpoint), KEY_SEPARATOR)
    pack_members = lake.pack_requests.read().select(
        "pack_no", explode(keys).alias("query")
    )
    origins = lake.tracked_books.read(stamp).select("query", "origin")
    pack_totals = lake.latest_pack_counts.read().withColumnRenamed(
        "message_id", "pack_no"
    )
    for lookup_df, join_key in (
        (origins, "query"),
        (pack_members, "query"),
        (pack_totals, "pack_no"),
    ):
        board = broadcast(board).join(lookup_df, join_key)
    return board.select(*BOARD, "isbn", "origin", "pack_no", "pack_count")


def rank_stored_counts(spark: SparkSession, input_dir: str, lake_dir: str) -> DataFrame:
    """Publish a leaderboard from the lake's latest counts and the catalog of the same run."""
    inputs = Inputs(spark, input_dir)
    lake = Lake(spark, lake_dir)
    counts_version = lake.latest_book_counts.require()
    stamp = counts_version.label
    lineage = (inputs.folder, counts_version.name)
    if not lake.latest_board.is_current(stamp, lineage):
        counts = lake.latest_book_counts.read(counts_version)
        catalog = lake.tracked_books.read(stamp)
        rank_and_publish(inputs, lake, counts, catalog, stamp, lineage, min_mentions=0)
    return lake.latest_board.read().select(*BOARD, "isbn")


def crawl_to_leaderboard(
    spark: SparkSession,
    input_dir: str,
    lake_dir: str | None = None,
    run_stamp: str | None = None,
    week_end: datetime = WEEK_END,
    settings: CatalogSettings = CatalogSettings(),
) -> DataFrame:
    """Run the batch layer end to end, from the crawl index and posts to the leaderboard.

    Each stage is checkpointed under the run stamp. A rerun with the same stamp skips stages that
    completed with the same parameters. Readers see the previous leaderboard until the final step
    publishes the new one.
    """
    inputs = Inputs(spark, input_dir)
    lake = Lake(spark, lake_dir)
    stamp = resolve_run_stamp(run_stamp)
    inputs.check(
        "crawl_manifests",
        "crawl_index",
        "raw_books",
        "posts",
        "first_editions",
        "blocked_authors",
    )
    discovery_lineage = (inputs.folder, settings.shop)
    catalog_lineage = (
        *discovery_lineage,
        settings.stop_words,
        settings.bracket_patterns,
    )
    isbns = lake.isbns.resume(
        stamp,
        discovery_lineage,
        lambda: views.load_discovered_isbns(inputs, settings.shop),
    )
    records = lake.metadata.resume(
        stamp,
        discovery_lineage,
        lambda: discovery.look_up_metadata(isbns, inputs.read("raw_books")),
    )
    catalog = lake.catalog.resume(
        stamp,
        catalog_lineage,
        lambda: select_catalog(with_search_keys(records, settings)),
    )
    counts = lake.book_counts.resume(
        stamp,
        (*catalog_lineage, week_end, settings.endpoint),
        lambda: count_weekly_mentions(
            inputs.spread("posts"), catalog.select("query"), week_end, settings.endpoint
        ),
    )
    return rank_and_publish(inputs, lake, counts, catalog, stamp)


def rank_and_publish(
    inputs: Inputs,
    lake: Lake,
    counts: DataFrame,
    catalog: DataFrame,
    run_stamp: str,
    lineage: tuple = (),
    min_mentions: int = 1,
) -> DataFrame:
    """Rank a run's counts, publish its catalog and watermarks, then publish the leaderboard."""
    books = leaderboard.join_book_details(
        counts.filter(col("total_count") >= min_mentions), catalog
    )
    board, *_ = run_concurrently(
        lake.spark,
        lambda: lake.boards.write(views.build_leaderboard(inputs, books), run_stamp),
        lambda: lake.served_catalog.publish(catalog, run_stamp),
        lambda: lake.watermarks.publish(counts, run_stamp),
    )
    return _publish_board(lake, board, run_stamp, lineage, None).select(*BOARD, "isbn")


def leaderboard_from_posts(
    spark: SparkSession,
    input_dir: str,
    week_end: datetime = WEEK_END,
    settings: CatalogSettings = CatalogSettings(),
) -> DataFrame:
    """Rank books by weekly mentions in the posts, counting the full catalog so none is missed."""
    inputs = Inputs(spark, input_dir, settings)
    keys = views.catalog(inputs).select(
        "query", "title_short", "author_text", "date_published"
    )
    books = count_weekly_mentions(inputs.spread("posts"), keys, week_end).filter(
        "total_count > 0"
    )
    return views.build_leaderboard(inputs, books).select(*BOARD)


def leaderboard_from_replies(
    spark: SparkSession, input_dir: str, settings: CatalogSettings = CatalogSettings()
) -> DataFrame:
    """Rank books from the latest run's single-book responses, even if that run is incomplete."""
    inputs = Inputs(spark, input_dir, settings)
    messages = filter_latest_run(inputs.read("count_requests"))
    totals = request_queue.get_stage_request_totals(
        messages, inputs.spread("api_responses"), "book"
    )
    counts = totals.withColumn(
        "query", query_from_url("request_url", settings.endpoint)
    )
    books = leaderboard.join_book_details(counts, views.catalog(inputs))
    return views.build_leaderboard(inputs, books).select(*BOARD)


def join_counts_to_books(
    spark: SparkSession,
    input_dir: str,
    lake_dir: str | None = None,
    run_stamp: str | None = None,
    settings: CatalogSettings = CatalogSettings(),
) -> DataFrame:
    """Join the latest counts to the catalog, sort, and write the latest and history fact tables."""
    books = views.load_counted_books(Inputs(spark, input_dir, settings))
    return _store_facts(Lake(spark, lake_dir), books, resolve_run_stamp(run_stamp))


def screen_board_candidates(
    spark: SparkSession, input_dir: str, settings: CatalogSettings = CatalogSettings()
) -> DataFrame:
    """Filter out books whose mentions likely refer to a brand, a public figure or a common word."""
    inputs = Inputs(spark, input_dir, settings)
    return views.build_candidates(inputs, views.load_counted_books(inputs)).select(
        *_CANDIDATE
    )


def merge_editions(
    spark: SparkSession, input_dir: str, settings: CatalogSettings = CatalogSettings()
) -> DataFrame:
    """Deduplicate editions across author spelling variants, keeping the most-mentioned one."""
    return leaderboard.dedup_editions(
        screen_board_candidates(spark, input_dir, settings)
    )


def warn_on_backlog(messages: DataFrame, responses: DataFrame) -> None:
    """Log a warning for each stage that has pending requests."""
    backlog = request_queue.summarize_backlog(messages, responses)
    pending_aggs = [
        F.sum(when(col("stage") == stage, col("pending")))
        for stage in request_queue.STAGES
    ]
    for stage, pending_count in zip(
        request_queue.STAGES, backlog.agg(*pending_aggs).first(), strict=True
    ):
        if pending_count:
            log.warning(
                "%d %s requests are unanswered; books may be missing",
                pending_count,
                stage,
            )


def _store_facts(lake: Lake, books: DataFrame, run_stamp: str) -> DataFrame:
    facts = leaderboard.build_book_facts(books)
    _, latest_facts = run_concurrently(
        lake.spark,
        lambda: lake.facts.write(facts, run_stamp),
        lambda: lake.latest_facts.publish(facts, run_stamp),
    )
    register_table(
        lake.spark, LATEST_FACTS_TABLE, lake.latest_facts.require().folder, "parquet"
    )
    return latest_facts


def _publish_board(
    lake: Lake,
    board: DataFrame,
    run_stamp: str,
    lineage: tuple,
    published_at: datetime | None,
) -> DataFrame:
    published_board = lake.latest_board.publish(board, run_stamp, lineage, published_at)
    log.info(
        "Run %s published a leaderboard of %d books", run_stamp, published_board.count()
    )
    return published_board
