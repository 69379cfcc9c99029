"""Count book mentions in the collected posts and reconcile them with the service's counts."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from mentionrank.defaults import AS_OF, WEEK_END, CatalogSettings
from mentionrank.operators import counts, mentions
from mentionrank.operators.catalog import find_untracked_keys
from mentionrank.operators.editions import own_mentions
from mentionrank.plans import views
from mentionrank.sources.datasets import resolve_run_stamp
from mentionrank.sources.inputs import Inputs
from mentionrank.sources.lake import Lake

LATEST_COUNTS_TABLE = "mentionrank_latest_counts"


def match_mentions(
    spark: SparkSession, input_dir: str, settings: CatalogSettings = CatalogSettings()
) -> DataFrame:
    """Match each post to every catalog book whose search words all appear in it."""
    inputs = Inputs(spark, input_dir, settings)
    return mentions.find_mentions(
        inputs.spread("posts"), views.build_catalog_index(inputs), "created_at"
    )


def hourly_mention_counts(
    spark: SparkSession, input_dir: str, settings: CatalogSettings = CatalogSettings()
) -> DataFrame:
    """Count each catalog book's mentions per UTC hour, matching the service's time buckets."""
    return mentions.count_mentions_by_bucket(match_mentions(spark, input_dir, settings))


def own_mention_counts(
    spark: SparkSession,
    input_dir: str,
    week_end: datetime = WEEK_END,
    settings: CatalogSettings = CatalogSettings(),
) -> DataFrame:
    """Count how many of each book's weekly mentions do not also match a longer title.

    For example, every post about Dune Messiah also matches Dune, which inflates Dune's count.
    """
    inputs = Inputs(spark, input_dir, settings)
    posts = mentions.filter_posts_by_week(inputs.spread("posts"), week_end)
    return own_mentions(posts, views.build_catalog_index(inputs))


def weekly_mention_counts(
    spark: SparkSession,
    input_dir: str,
    lake_dir: str | None = None,
    run_stamp: str | None = None,
    week_end: datetime = WEEK_END,
    settings: CatalogSettings = CatalogSettings(),
) -> DataFrame:
    """Count each catalog book's mentions for the week and publish them as the latest counts."""
    inputs = Inputs(spark, input_dir, settings)
    keys = views.catalog(inputs).select("query")
    weekly_counts = mentions.count_weekly_mentions(
        inputs.spread("posts"), keys, week_end, settings.endpoint
    )
    return Lake(spark, lake_dir).latest_book_counts.publish(
        weekly_counts, resolve_run_stamp(run_stamp)
    )


def publish_latest_counts(
    spark: SparkSession,
    input_dir: str,
    lake_dir: str | None = None,
    run_stamp: str | None = None,
    settings: CatalogSettings = CatalogSettings(),
) -> DataFrame:
    """Publish the latest count per request as a CSV-backed SQL table and return that table.

    A row's ``end_date`` is the book's watermark, from which the speed layer resumes counting.
    """
    latest_counts = views.latest_counts(Inputs(spark, input_dir, settings))
    return export_counts(
        Lake(spark, lake_dir), latest_counts, resolve_run_stamp(run_stamp)
    )


def export_counts(lake: Lake, latest_counts: DataFrame, run_stamp: str) -> DataFrame:
    """Replace the CSV export and its SQL table, and return that table."""
    lake.watermarks.publish(latest_counts, run_stamp)
    return lake.watermarks.register(LATEST_COUNTS_TABLE)


def untracked_counts(
    spark: SparkSession, input_dir: str, settings: CatalogSettings = CatalogSettings()
) -> DataFrame:
    """Return the latest counts that match no catalog book (wasted requests), with the reason."""
    inputs = Inputs(spark, input_dir, settings)
    key_counts = (
        views.latest_counts(inputs)
        .dropna(subset="query")
        .select("query", "total_count")
    )
    return find_untracked_keys(key_counts, views.load_keyed_records(inputs))


def mentions_since_watermark(
    spark: SparkSession,
    input_dir: str,
    as_of: datetime = AS_OF,
    settings: CatalogSettings = CatalogSettings(),
) -> DataFrame:
    """For each book with a batch count, count mentions from its watermark up to ``as_of``."""
    inputs = Inputs(spark, input_dir, settings)
    watermarks = counts.watermarks(views.latest_counts(inputs))
    return mentions.count_since_watermark(inputs.spread("posts"), watermarks, as_of)


def reconcile_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare every count the service reported with the collected posts of the same period."""
    inputs = Inputs(spark, input_dir)
    return counts.reconcile(inputs.read("book_counts"), inputs.spread("posts"))
