"""Build the catalog and keep it up to date."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from mentionrank.defaults import CatalogSettings
from mentionrank.operators import catalog, packing
from mentionrank.operators.discovery import look_up_metadata
from mentionrank.operators.joins import union_batches
from mentionrank.operators.metadata import parse_frame_files
from mentionrank.operators.ordering import Order
from mentionrank.plans import views
from mentionrank.plans.discovery.jobs import store_product_pages
from mentionrank.session import materialize, run_concurrently
from mentionrank.sources.datasets import resolve_run_stamp
from mentionrank.sources.inputs import Inputs
from mentionrank.sources.lake import Lake

log = logging.getLogger(__name__)


def normalize_search_text(
    spark: SparkSession, input_dir: str, settings: CatalogSettings = CatalogSettings()
) -> DataFrame:
    """Derive normalised search text and a search key from each record's title and authors."""
    records = (
        Inputs(spark, input_dir)
        .spread("raw_books")
        .filter(catalog.has_title_and_authors())
    )
    columns = ("src_ord", "title_short", "author_text", "search_text", "query")
    return catalog.with_search_keys(records, settings).select(*columns)


def build_catalog(
    spark: SparkSession,
    input_dir: str,
    lake_dir: str | None = None,
    run_stamp: str | None = None,
    settings: CatalogSettings = CatalogSettings(),
) -> DataFrame:
    """Deduplicate metadata to one record per usable search key and write it under the run stamp."""
    books = views.catalog(Inputs(spark, input_dir, settings))
    return Lake(spark, lake_dir).catalog.write(books, resolve_run_stamp(run_stamp))


def validate_book_records(
    spark: SparkSession,
    input_dir: str,
    lake_dir: str | None = None,
    run_stamp: str | None = None,
    settings: CatalogSettings = CatalogSettings(),
) -> DataFrame:
    """Return each metadata record's validation result and quarantine the rejected records."""
    records = catalog.with_verdicts(
        Inputs(spark, input_dir).spread("raw_books"), settings
    )
    rejected = records.filter("verdict != 'kept'")
    Lake(spark, lake_dir).rejected_books.publish(rejected, resolve_run_stamp(run_stamp))
    return records.select("src_ord", "query", "verdict")


def merge_catalog_runs(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Merge each lookup run's catalog into a cumulative catalog that retains every key.

    Each version of the cumulative catalog shares its label with a ledger of the runs it contains.
    The ledger is written first, so after a failure at any point, a retry merges exactly the runs
    still missing from the catalog.
    """
    inputs = Inputs(spark, input_dir)
    lake = Lake(spark, lake_dir)
    version = lake.cumulative_catalog.current()
    ledger = lake.merged_runs
    merged_runs = (
        ledger.read(ledger.require(version.label)) if version else ledger.empty()
    )
    all_runs = materialize(
        inputs.read("raw_books").select("run_id").union(merged_runs).distinct()
    )
    merged_run_ids = {row.run_id for row in merged_runs.collect()}
    pending_run_ids = {row.run_id for row in all_runs.collect()} - merged_run_ids
    if not pending_run_ids:
        return lake.cumulative_catalog.read_or_empty()

    label = f"{len(merged_run_ids) + len(pending_run_ids)}-runs"
    records = inputs.spread("raw_books").filter(col("run_id").isin(*pending_run_ids))
    catalogs = catalog.clean_catalog(records, per=["run_id"])
    catalogs = materialize(catalogs.select(*lake.run_catalogs.schema))
    run_concurrently(
        spark,
        lambda: lake.run_catalogs.write_runs(catalogs, "run_id"),
        lambda: ledger.publish(all_runs, label),
    )
    cumulative = catalog.merge_catalogs(
        lake.cumulative_catalog.read_or_empty(), catalogs
    )
    return lake.cumulative_catalog.publish(cumulative, label)


def catalog_job(
    spark: SparkSession,
    input_dir: str,
    lake_dir: str | None = None,
    run_stamp: str | None = None,
    settings: CatalogSettings = CatalogSettings(),
) -> DataFrame:
    """Run the weekly catalog job: discover books, merge them in, and queue count requests.

    Stored metadata takes precedence over this run's lookups, so a book's record is stable across
    weeks. Without a usable crawl, only stored metadata is used. Each key is returned with its pack
    and batch numbers, which are null if the key exceeds the service's length limit.
    """
    inputs = Inputs(spark, input_dir)
    lake = Lake(spark, lake_dir)
    stamp = resolve_run_stamp(run_stamp)
    pages = views.product_pages(inputs, settings.shop)
    isbns = store_product_pages(lake, pages, stamp, settings.shop)
    new_records = lake.metadata.write(
        look_up_metadata(isbns, inputs.read("raw_books")), stamp
    )

    records = union_batches(
        lake.additions.empty(),
        read_stored_metadata(inputs).withColumn("origin", lit("stored")),
        new_records.withColumn("origin", lit("new")),
    )
    stored_first = [col("origin") == "new", *catalog.ARRIVAL_ORDER]
    books = catalog.select_catalog(
        catalog.with_search_keys(records, settings), stored_first
    )
    return store_catalog_and_queue_packs(
        inputs, lake, books, stored_first, stamp, settings
    ).select(
        "query", "isbn", "title_short", "author_text", "origin", "pack_no", "batch_no"
    )


def read_stored_metadata(inputs: Inputs) -> DataFrame:
    """Read earlier runs' lookup records from snapshot files, using the file path as ``run_id``."""
    records = parse_frame_files(inputs.spread("snapshot_files"))
    return records.withColumnsRenamed({"path": "run_id", "row_no": "src_ord"})


def store_catalog_and_queue_packs(
    inputs: Inputs,
    lake: Lake,
    books: DataFrame,
    order: Order,
    stamp: str,
    settings: CatalogSettings,
) -> DataFrame:
    """Write a run's catalog, queue its packs, and return it with each key's pack and batch."""
    books = lake.tracked_books.write(books, stamp)
    keys = books.select("query", "origin", "added_at", *catalog.ARRIVAL_ORDER)
    packed = materialize(packing.pack_queries(keys, order))
    # Clear last week's counts before publishing new requests, so new counts cannot be deleted.
    lake.latest_pack_counts.clear(stamp)
    lake.latest_book_counts.clear(stamp)
    requests = packing.pack_requests(packed, settings.endpoint)
    lake.pack_requests.publish(requests, stamp, made_with=(inputs.folder, settings))
    log.info("Run %s tracks %d books", stamp, books.count())
    return books.join(
        packed.withColumns(packing.batch_columns(col("pack_no"))), "query", "left"
    )
