"""Build the catalog incrementally, so a book stays tracked even if a later crawl omits it.

The lake stores the first complete record for every key seen. Each run merges in its own lookups
without reprocessing earlier crawls. Deduplication keeps the earliest record regardless of run
order, so reruns and backfills neither duplicate nor lose data.
"""

from datetime import datetime

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros, when

from mentionrank.defaults import CatalogSettings
from mentionrank.functions.times import format_utc
from mentionrank.operators import catalog, discovery
from mentionrank.operators.joins import union_batches
from mentionrank.plans.catalog.jobs import (
    read_stored_metadata,
    store_catalog_and_queue_packs,
)
from mentionrank.sources.datasets import fingerprint
from mentionrank.sources.inputs import Inputs
from mentionrank.sources.lake import Lake

# Seed metadata has a null added_at, so it sorts first.
_ORDER = ("added_at", *catalog.ARRIVAL_ORDER)
_NO_CRAWL = Row(stamp="0", micros=None, crawl=None)


def extend_catalog(
    spark: SparkSession,
    input_dir: str,
    lake_dir: str | None = None,
    as_of: datetime | None = None,
    settings: CatalogSettings = CatalogSettings(),
) -> DataFrame:
    """Add the latest crawl's books to the lake's catalog and queue count requests for all books.

    The latest valid manifest up to ``as_of`` determines the crawl; its fetch time is the run stamp.
    """
    inputs = Inputs(spark, input_dir)
    return _extend_catalog(
        inputs, Lake(spark, lake_dir), _runs(inputs, as_of)[-1], settings
    )


def accumulate_catalog(
    spark: SparkSession,
    input_dir: str,
    lake_dir: str | None = None,
    settings: CatalogSettings = CatalogSettings(),
) -> DataFrame:
    """Extend the catalog for each valid manifest in order, and report which run added each book.

    Runs already completed with the same input directory and settings are skipped, except the last.
    """
    inputs = Inputs(spark, input_dir)
    lake = Lake(spark, lake_dir)
    *earlier_runs, latest_run = _runs(inputs, None)
    for run in earlier_runs:
        queue_version = lake.pack_requests.current(run.stamp)
        if not queue_version or queue_version.made_with != fingerprint(
            (inputs.folder, settings)
        ):
            _extend_catalog(inputs, lake, run, settings)
    return _extend_catalog(inputs, lake, latest_run, settings)


def _runs(inputs: Inputs, as_of: datetime | None) -> list[Row]:
    """Return one run per valid manifest, oldest first, or ``[_NO_CRAWL]`` if there are none."""
    manifests = discovery.parse_crawl_manifests(inputs.read("crawl_manifests"))
    if as_of:
        manifests = manifests.filter(col("fetched_at") <= lit(as_of))
    stamp = format_utc("fetched_at", "yyyyMMddHHmmssSSSSSS").alias("stamp")
    runs = manifests.select(stamp, unix_micros("fetched_at").alias("micros"), "crawl")
    return sorted(runs.collect()) or [_NO_CRAWL]


def _extend_catalog(
    inputs: Inputs, lake: Lake, run: Row, settings: CatalogSettings
) -> DataFrame:
    added_at = timestamp_micros(lit(run.micros).cast("long"))
    pages = discovery.product_pages(
        inputs.read("crawl_index"), run.crawl, settings.shop
    )
    new_records = discovery.look_up_metadata(
        discovery.extract_distinct_isbns(pages, settings.shop), inputs.read("raw_books")
    ).withColumns({"added_at": added_at, "crawl": lit(run.crawl).cast("string")})
    records = lake.additions.write(new_records, run.stamp)

    key_rules = (tuple(settings.stop_words), tuple(settings.bracket_patterns))
    previous_version = lake.first_records.current()
    if previous_version and previous_version.made_with == fingerprint(key_rules):
        existing_records = lake.first_records.read(previous_version)
    else:
        existing_records = lake.first_records.empty()
        records = union_batches(read_stored_metadata(inputs), lake.additions.read_all())
    keyed = union_batches(existing_records, catalog.with_search_keys(records, settings))

    # Publish the full catalog under the lake's latest run stamp, even when rerunning an older run.
    stamp = max(run.stamp, previous_version.label) if previous_version else run.stamp
    deduped = lake.first_records.publish(
        catalog.first_records(keyed, _ORDER), stamp, key_rules
    )
    origin = when(col("added_at").isNull(), "stored").otherwise("new")
    books = catalog.filter_usable_records(deduped).withColumn("origin", origin)
    return store_catalog_and_queue_packs(
        inputs, lake, books, _ORDER, stamp, settings
    ).select(
        "query",
        "isbn",
        "title_short",
        "author_text",
        "added_at",
        "crawl",
        "pack_no",
        "batch_no",
    )
