"""Discover books in a web crawl by extracting ISBNs from the shop's product URLs."""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    get,
    lag,
    lit,
    nvl2,
    regexp_extract_all,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
)

from mentionrank.defaults import SHOP_URL
from mentionrank.functions.arrays import evaluate_once
from mentionrank.functions.payloads import is_complete_json, parse_json_records
from mentionrank.operators.joins import skew_aware_join
from mentionrank.sources.schemas import BOOK_RECORD, PAGE_CAPTURE

# Product page path relative to the shop's base URL: a slug, /dp/, an all-digit ISBN-10 in the
# English-language groups 0 and 1, and a trailing slash.
PRODUCT_PATH = r"[^/]*/dp/([01][0-9]{9})/"

# Sketches of 2^14 hashes are exact up to that many ISBNs, with about 0.8% error above that.
_SKETCH_BITS = 14


def parse_crawl_manifests(manifests: DataFrame) -> DataFrame:
    """Return ``fetched_at`` and the first ``crawl`` of each fully downloaded manifest."""
    body = col("body")
    first_crawl = when(
        is_complete_json(body), get(parse_json_records(body, "", "id string"), 0).id
    )
    return manifests.select(
        "fetched_at", evaluate_once(first_crawl).alias("crawl")
    ).dropna(subset="crawl")


def get_latest_crawl(manifests: DataFrame) -> str | None:
    """Return the latest crawl ID: the first entry of the most recent complete manifest."""
    latest = parse_crawl_manifests(manifests).orderBy(desc("fetched_at")).first()
    return latest.crawl if latest else None


def extract_isbn(url: Column | str, shop: str = SHOP_URL) -> Column:
    """Extract the ISBN from a product page URL; null for any other URL."""
    return get(regexp_extract_all(url, lit(_product_url_pattern(shop)), 1), 0)


def filter_product_urls(crawl_index: DataFrame, shop: str = SHOP_URL) -> DataFrame:
    """Keep product page captures. The redundant prefix check enables Parquet predicate pushdown."""
    url = col("url")
    return crawl_index.filter(
        url.startswith(shop) & url.rlike(_product_url_pattern(shop))
    )


def _product_url_pattern(shop: str) -> str:
    return rf"\A{re.escape(shop)}{PRODUCT_PATH}"


def product_pages(
    crawl_index: DataFrame, crawl_id: str | None, shop: str = SHOP_URL
) -> DataFrame:
    """Return a crawl's product pages and archive locations; empty if ``crawl_id`` is None."""
    return filter_product_urls(
        crawl_index.filter(col("crawl") == crawl_id), shop
    ).select(*PAGE_CAPTURE)


def extract_distinct_isbns(pages: DataFrame, shop: str = SHOP_URL) -> DataFrame:
    """Return the distinct ISBNs of the product pages."""
    return pages.select(
        evaluate_once(extract_isbn("url", shop)).alias("isbn")
    ).distinct()


def look_up_metadata(isbns: DataFrame, books: DataFrame) -> DataFrame:
    """Return all metadata records for the given ISBNs."""
    return skew_aware_join(books, isbns.select("isbn"), ["isbn"], "left_semi").select(
        *BOOK_RECORD
    )


def _count_captures(crawl_index: DataFrame, shop: str) -> DataFrame:
    """Count captures per crawl and ISBN. Non-product pages are grouped under a null ISBN."""
    isbn = extract_isbn("url", shop).alias("isbn")
    return crawl_index.groupBy("crawl", isbn).agg(count("*").alias("captures"))


def compute_isbn_churn(crawl_index: DataFrame, shop: str = SHOP_URL) -> DataFrame:
    """Count each crawl's captures, ISBNs, new ISBNs and ISBNs lost since the previous crawl.

    Both windows have at most one row per crawl in each partition.
    """
    last_seen = lag("crawl").over(Window.partitionBy("isbn").orderBy("crawl"))
    counts_by_last_seen = (
        _count_captures(crawl_index, shop)
        .withColumn("last_seen", last_seen)
        .groupBy("crawl", "last_seen")
        .agg(
            F.sum("captures").alias("captures"),
            F.sum(nvl2("isbn", "captures", lit(0))).alias("product_captures"),
            count("isbn").alias("isbns"),
        )
    )
    crawl_totals = counts_by_last_seen.groupBy("crawl").agg(
        *[
            F.sum(column).alias(column)
            for column in ("captures", "product_captures", "isbns")
        ],
        F.sum(nvl2("last_seen", lit(0), "isbns")).alias("new_isbns"),
        F.max(struct("last_seen", "isbns")).alias("nearest"),
    )
    crawl_window = Window.orderBy("crawl")
    latest_cohort = col("nearest")
    retained = when(
        latest_cohort.last_seen == lag("crawl").over(crawl_window), latest_cohort.isbns
    )
    lost = lag("isbns", 1, 0).over(crawl_window) - coalesce(retained, lit(0))
    return crawl_totals.withColumn("lost_isbns", lost).drop("nearest")


def compute_isbn_funnel(
    crawl_index: DataFrame,
    records: DataFrame,
    tracked: DataFrame,
    mentioned: DataFrame,
    shop: str = SHOP_URL,
) -> DataFrame:
    """Count the ISBNs found, looked up, tracked and mentioned per crawl.

    ``records`` holds the ``isbn`` and ``query`` of all metadata. ``tracked`` and ``mentioned`` hold
    the ``query`` of the books that reached each stage, and may contain duplicates.
    """
    key_stages = (
        tracked.select("query", lit(False).alias("mentioned"))
        .union(mentioned.select("query", lit(True)))
        .groupBy("query")
        .agg(bool_or("mentioned").alias("mentioned"))
    )
    isbn_stages = (
        skew_aware_join(records, key_stages, ["query"], "left")
        .groupBy("isbn")
        .agg(lit(True).alias("looked_up"), bool_or("mentioned").alias("mentioned"))
    )
    return (
        _count_captures(crawl_index, shop)
        .join(isbn_stages, "isbn", "left")
        .groupBy("crawl")
        .agg(
            count("isbn").alias("isbns"),
            count("looked_up").alias("looked_up"),
            count("mentioned").alias("tracked"),
            count_if("mentioned").alias("mentioned"),
        )
    )


def isbn_sketches(crawl_index: DataFrame, shop: str = SHOP_URL) -> DataFrame:
    """Build a mergeable, bounded-size theta sketch of each crawl's ISBNs."""
    sketch = theta_sketch_agg(extract_isbn("url", shop), _SKETCH_BITS)
    return (
        filter_product_urls(crawl_index, shop)
        .groupBy("crawl")
        .agg(sketch.alias("sketch"))
    )


def merge_sketches(sketches: DataFrame) -> DataFrame:
    """Merge partial sketches, which may overlap, into one sketch per crawl."""
    return sketches.groupBy("crawl").agg(
        theta_union_agg("sketch", _SKETCH_BITS).alias("sketch")
    )


def estimate_isbns(sketches: DataFrame) -> DataFrame:
    """Estimate per-crawl and cumulative distinct ISBN counts from one sketch per crawl.

    A union retains exactly the smallest hashes, so it is applied even to a single sketch. This
    makes the estimate independent of the order and number of captures.
    """
    union = theta_union_agg("sketch", _SKETCH_BITS)
    crawl_window = Window.orderBy("crawl")
    return sketches.select(
        "crawl",
        theta_sketch_estimate(union.over(crawl_window.rowsBetween(0, 0))).alias(
            "isbns"
        ),
        theta_sketch_estimate(union.over(crawl_window)).alias("isbns_so_far"),
    )
