"""Build the dashboard caption and the sample posts shown next to the leaderboard."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from mentionrank.defaults import AS_OF, PUBLISHED_AT, CatalogSettings
from mentionrank.operators import dashboard
from mentionrank.operators.joins import union_batches
from mentionrank.plans import views
from mentionrank.plans.dashboard import figures
from mentionrank.sources.inputs import Inputs
from mentionrank.sources.lake import Lake

SEED = "42"


def original_posts(spark: SparkSession, input_dir: str, lang: str = "en") -> DataFrame:
    """Return deduplicated original posts in the given language, with author usernames."""
    inputs = Inputs(spark, input_dir)
    posts = dashboard.filter_original_posts(inputs.read("posts"), lang).distinct()
    return dashboard.attach_usernames(posts, inputs.read("accounts"))


def sample_search_requests(
    spark: SparkSession,
    input_dir: str,
    seed: str = SEED,
    settings: CatalogSettings = CatalogSettings(),
) -> DataFrame:
    """Build post search requests for a deterministic, seeded sample of 25 leaderboard books."""
    return dashboard.sample_searches(
        views.build_latest_leaderboard(Inputs(spark, input_dir, settings)), seed
    )


def recent_posts(
    spark: SparkSession,
    input_dir: str,
    seed: str = SEED,
    settings: CatalogSettings = CatalogSettings(),
) -> DataFrame:
    """Return the latest original post for each of up to 13 sampled leaderboard books."""
    inputs = Inputs(spark, input_dir)
    sample = sample_search_requests(spark, input_dir, seed, settings)
    return dashboard.select_showcase_posts(
        sample, inputs.spread("posts"), inputs.read("accounts")
    )


def serve_published_page(
    spark: SparkSession,
    input_dir: str,
    lake_dir: str | None = None,
    seed: str = SEED,
    published_at: datetime = PUBLISHED_AT,
    as_of: datetime = AS_OF,
    settings: CatalogSettings = CatalogSettings(),
) -> DataFrame:
    """Rebuild the page's caption and sample posts from the published leaderboard.

    The leaderboard, catalog and publication time are read from the lake, so counts and metadata
    ingested later have no effect. If the lake has no leaderboard, one is published first with
    timestamp ``published_at``. Panels built from a different leaderboard are refreshed as of ``as_of``.
    """
    inputs = Inputs(spark, input_dir, settings)
    lake = Lake(spark, lake_dir)
    version = figures.ensure_board_version(inputs, lake, published_at)
    if not lake.panels.is_current(version.label, made_with=(version.name,)):
        figures.publish_panels(inputs, lake, version, as_of)

    board = figures.read_published_board(lake, version)
    published_at_col = lit(version.published_at)
    caption = figures.served_catalog(lake, version).agg(
        lit("caption").alias("panel"),
        lit(1).alias("position"),
        dashboard.caption(count("*"), published_at_col).alias("text"),
    )
    sample = dashboard.sample_searches(board, seed)
    showcase_posts = dashboard.select_showcase_posts(
        sample, inputs.spread("posts"), inputs.read("accounts")
    )
    posts = showcase_posts.join(board, "query").withColumn("panel", lit("posts"))
    page = union_batches(caption, posts).withColumn("published_at", published_at_col)
    return lake.page.publish(page, version.label, made_with=(version.name,))
