"""Per-crawl reports on ISBN churn, coverage and cardinality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from mentionrank.defaults import SHOP_URL, CatalogSettings
from mentionrank.operators import discovery
from mentionrank.operators.catalog import select_catalog
from mentionrank.operators.mentions import index_keys, match_posts
from mentionrank.plans import views
from mentionrank.sources.datasets import resolve_run_stamp
from mentionrank.sources.inputs import Inputs
from mentionrank.sources.lake import Lake


def crawl_isbn_churn(
    spark: SparkSession, input_dir: str, shop_url: str = SHOP_URL
) -> DataFrame:
    """Count the ISBNs first seen in each crawl and those dropped since the previous crawl."""
    return discovery.compute_isbn_churn(
        Inputs(spark, input_dir).read("crawl_index"), shop_url
    )


def discovery_funnel(
    spark: SparkSession, input_dir: str, settings: CatalogSettings = CatalogSettings()
) -> DataFrame:
    """Count the ISBNs per crawl that have metadata, are tracked, and were ever mentioned."""
    inputs = Inputs(spark, input_dir, settings)
    records = views.load_keyed_records(inputs)
    index = index_keys(select_catalog(records).select("query"))
    matches = match_posts(inputs.spread("posts"), index)
    captures = inputs.read("crawl_index")
    return discovery.compute_isbn_funnel(
        captures, records, index.keys, matches, settings.shop
    )


def approx_distinct_isbns(
    spark: SparkSession,
    input_dir: str,
    lake_dir: str | None = None,
    run_stamp: str | None = None,
    shop_url: str = SHOP_URL,
) -> DataFrame:
    """Estimate per-crawl and cumulative distinct ISBN counts to size the metadata lookups.

    The lake stores one small sketch per crawl and a manifest of processed files. Only new files are
    read, whether they belong to a new or an existing crawl. If a processed file was modified or
    deleted, all sketches are rebuilt. Reprocessing a file, e.g. after an interruption, is idempotent.
    """
    inputs = Inputs(spark, input_dir)
    lake = Lake(spark, lake_dir)
    stamp = resolve_run_stamp(run_stamp)
    current_files = inputs.listing("crawl_index")
    crawl_index = inputs.read("crawl_index")
    existing_sketches = lake.isbn_sketches.empty()
    manifest_version = lake.sketched_files.current()
    if manifest_version and lake.isbn_sketches.is_current(
        manifest_version.label, (shop_url,)
    ):
        processed_files = lake.sketched_files.read(manifest_version)
        if processed_files.subtract(current_files).isEmpty():
            new_paths = [
                row.file_path
                for row in current_files.subtract(processed_files).collect()
            ]
            existing_sketches = lake.isbn_sketches.read()
            crawl_index = crawl_index.filter(col("_metadata.file_path").isin(new_paths))
    sketches = discovery.merge_sketches(
        existing_sketches.unionByName(discovery.isbn_sketches(crawl_index, shop_url))
    )
    published_sketches = lake.isbn_sketches.publish(sketches, stamp, (shop_url,))
    lake.sketched_files.publish(current_files, stamp)
    return discovery.estimate_isbns(published_sketches)
