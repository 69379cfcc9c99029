"""Build the data for the dashboard's tables and charts."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from mentionrank.defaults import AS_OF, CatalogSettings
from mentionrank.operators import dashboard
from mentionrank.plans import views
from mentionrank.plans.leaderboard.jobs import weekly_leaderboard
from mentionrank.session import materialize
from mentionrank.sources.datasets import Version
from mentionrank.sources.inputs import Inputs
from mentionrank.sources.lake import Lake
from mentionrank.sources.schemas import BOARD


def ensure_board_version(
    inputs: Inputs, lake: Lake, published_at: datetime | None = None
) -> Version:
    """Return the current leaderboard version, publishing one from the inputs if none exists."""
    if not lake.latest_board.current():
        options = {"published_at": published_at, "settings": inputs.settings}
        weekly_leaderboard(inputs.spark, inputs.folder, lake.root, **options)
    return lake.latest_board.require()


def read_published_board(lake: Lake, version: Version) -> DataFrame:
    """Read a published leaderboard, including each book's request URL and ``watermark``."""
    board = lake.latest_board.read(version)
    return board.select(*BOARD, "request_url", board.end_date.alias("watermark"))


def served_catalog(lake: Lake, version: Version) -> DataFrame:
    """Read the catalog published with the given leaderboard version."""
    return lake.served_catalog.read(lake.served_catalog.require(version.label))


def publish_panels(
    inputs: Inputs, lake: Lake, version: Version, as_of: datetime
) -> DataFrame:
    """Rebuild and publish the dashboard panels from the given leaderboard version."""
    live_board = dashboard.live_board(
        read_published_board(lake, version), inputs.read("posts"), as_of
    )
    year = as_of.astimezone(UTC).year
    panels = dashboard.panels(
        materialize(live_board), served_catalog(lake, version), year
    )
    return lake.panels.publish(panels, version.label, made_with=(version.name,))


def dashboard_refresh(
    spark: SparkSession,
    input_dir: str,
    lake_dir: str | None = None,
    as_of: datetime = AS_OF,
    settings: CatalogSettings = CatalogSettings(),
) -> DataFrame:
    """Run the dashboard job: rebuild all panels from the published leaderboard and newer posts.

    The leaderboard version is pinned, and the catalog and watermarks come from the same run, so a
    concurrent leaderboard publish cannot mix data from two weeks on one page.
    """
    inputs = Inputs(spark, input_dir, settings)
    lake = Lake(spark, lake_dir)
    return publish_panels(inputs, lake, ensure_board_version(inputs, lake), as_of)


def live_counts_from_replies(
    spark: SparkSession,
    input_dir: str,
    lake_dir: str | None = None,
    settings: CatalogSettings = CatalogSettings(),
) -> DataFrame:
    """Re-rank the published leaderboard using the ingested replies to its resume requests.

    The result replaces the served live board. It is always recomputed from the unmodified batch
    counts, so the refresh is idempotent.
    """
    inputs = Inputs(spark, input_dir, settings)
    lake = Lake(spark, lake_dir)
    version = ensure_board_version(inputs, lake)
    replies = inputs.read("resume_responses")
    live_board = materialize(
        dashboard.refresh_board(read_published_board(lake, version), replies)
    )
    lake.live_board.publish(live_board, f"replies-{version.name}")
    return live_board.select(
        *(
            "query",
            "rank",
            "batch_rank",
            "shortened_title",
            "author",
            "year",
            "batch_mentions",
        ),
        *("delta", "mentions", "watermark", "response_id", "counted_until"),
    )


def merge_live_counts(
    spark: SparkSession,
    input_dir: str,
    as_of: datetime = AS_OF,
    settings: CatalogSettings = CatalogSettings(),
) -> DataFrame:
    """Refresh the leaderboard: add mentions since the batch, re-rank, and flag changes."""
    inputs = Inputs(spark, input_dir, settings)
    board = views.build_leaderboard(inputs, views.load_counted_books(inputs))
    board = board.select(*BOARD, board.end_date.alias("watermark"))
    return dashboard.live_board(board, inputs.read("posts"), as_of).select(
        *(
            "query",
            "rank",
            "batch_rank",
            "shortened_title",
            "author",
            "year",
            "mentions",
        ),
        *("delta", "is_updated", "note"),
    )


def mentions_by_year(
    spark: SparkSession, input_dir: str, settings: CatalogSettings = CatalogSettings()
) -> DataFrame:
    """Sum the leaderboard's batch mentions by publication year."""
    return dashboard.aggregate_by_year(
        views.build_latest_leaderboard(Inputs(spark, input_dir, settings))
    )


def mentions_by_year_band(
    spark: SparkSession,
    input_dir: str,
    as_of: datetime = AS_OF,
    settings: CatalogSettings = CatalogSettings(),
) -> DataFrame:
    """Sum the leaderboard's batch mentions in 25-year bands, up to the year of ``as_of``."""
    board = views.build_latest_leaderboard(Inputs(spark, input_dir, settings))
    return dashboard.year_band_totals(board, as_of.astimezone(UTC).year)


def mentions_by_author(
    spark: SparkSession,
    input_dir: str,
    as_of: datetime = AS_OF,
    settings: CatalogSettings = CatalogSettings(),
) -> DataFrame:
    """Rank the leaderboard's authors by live mentions and paginate them for the chart."""
    return dashboard.author_totals(merge_live_counts(spark, input_dir, as_of, settings))


def reporting_period(
    spark: SparkSession, input_dir: str, settings: CatalogSettings = CatalogSettings()
) -> DataFrame:
    """Return the number of tracked books and the seven-day period of the latest snapshot file."""
    inputs = Inputs(spark, input_dir, settings)
    return dashboard.get_reporting_period(
        views.catalog(inputs), inputs.read("snapshot_files")
    )
