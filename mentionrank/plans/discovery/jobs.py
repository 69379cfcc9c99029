"""Extract ISBNs from the latest crawl and look up their metadata."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from mentionrank.defaults import SHOP_URL
from mentionrank.operators import discovery
from mentionrank.operators.packing import chunk_isbns
from mentionrank.plans import views
from mentionrank.sources.datasets import resolve_run_stamp
from mentionrank.sources.exchange import register_table
from mentionrank.sources.inputs import Inputs
from mentionrank.sources.lake import Lake

PRODUCT_PAGES_TABLE = "mentionrank_product_pages"


def store_product_pages(
    lake: Lake, pages: DataFrame, run_stamp: str, shop_url: str
) -> DataFrame:
    """Write product pages to a SQL table, export their ISBNs and return the export as read back."""
    lake.product_pages.write(pages, run_stamp)
    table_path = lake.product_pages.folder(run_stamp)
    table = register_table(lake.spark, PRODUCT_PAGES_TABLE, table_path, "parquet")
    return lake.isbns.write(
        discovery.extract_distinct_isbns(table, shop_url), run_stamp
    )


def discover_isbns(
    spark: SparkSession,
    input_dir: str,
    lake_dir: str | None = None,
    run_stamp: str | None = None,
    shop_url: str = SHOP_URL,
) -> DataFrame:
    """Extract distinct ISBNs from the shop's product URLs in the latest published crawl.

    Using the crawl narrows the millions of books in print to those linked on the web. The product
    pages overwrite a SQL table, and their ISBNs are exported as gzipped JSON Lines.
    """
    inputs = Inputs(spark, input_dir)
    crawl = discovery.get_latest_crawl(inputs.read("crawl_manifests"))
    pages = discovery.product_pages(inputs.read("crawl_index"), crawl, shop_url)
    isbns = store_product_pages(
        Lake(spark, lake_dir), pages, resolve_run_stamp(run_stamp), shop_url
    )
    return isbns.withColumn("crawl", lit(crawl).cast("string"))


def enrich_isbns(
    spark: SparkSession,
    input_dir: str,
    lake_dir: str | None = None,
    run_stamp: str | None = None,
    shop_url: str = SHOP_URL,
) -> DataFrame:
    """Look up all metadata records for the discovered ISBNs and write them under the run stamp."""
    inputs = Inputs(spark, input_dir)
    isbns = views.load_discovered_isbns(inputs, shop_url)
    records = discovery.look_up_metadata(isbns, inputs.read("raw_books"))
    return Lake(spark, lake_dir).metadata.write(records, resolve_run_stamp(run_stamp))


def chunk_isbn_lookups(
    spark: SparkSession, input_dir: str, shop_url: str = SHOP_URL
) -> DataFrame:
    """Batch the discovered ISBNs into payloads for the metadata service's bulk lookup."""
    return chunk_isbns(views.load_discovered_isbns(Inputs(spark, input_dir), shop_url))
