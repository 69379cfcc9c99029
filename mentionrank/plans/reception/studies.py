"""Exact analyses of book mentions and the accounts that post them."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from mentionrank.defaults import WEEK_END, CatalogSettings
from mentionrank.operators import reception
from mentionrank.operators.companions import find_related_books
from mentionrank.operators.exclusions import flag_blocked_authors
from mentionrank.operators.mentions import mention_sets, filter_posts_by_week
from mentionrank.plans import views
from mentionrank.plans.catalog.editions import edition_clusters
from mentionrank.plans.leaderboard.jobs import merge_editions
from mentionrank.sources.inputs import Inputs


def reception_by_decade(
    spark: SparkSession, input_dir: str, settings: CatalogSettings = CatalogSettings()
) -> DataFrame:
    """Aggregate the week's mentions of all counted books by publication decade."""
    return reception.decade_totals(merge_editions(spark, input_dir, settings))


def mention_breakdown(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report how much of each book's count comes from retweets, replies or a single account."""
    inputs = Inputs(spark, input_dir)
    return reception.summarize_mention_sources(
        inputs.spread("posts"), views.build_counted_key_index(inputs)
    )


def books_mentioned_together(
    spark: SparkSession, input_dir: str, top_n: int = 10
) -> DataFrame:
    """For each book, find the books that most often co-occur in posts, as reading suggestions."""
    inputs = Inputs(spark, input_dir)
    book_sets = mention_sets(
        inputs.spread("posts"), views.build_counted_key_index(inputs)
    )
    return find_related_books(book_sets, top_n)


def public_figure_candidates(
    spark: SparkSession,
    input_dir: str,
    min_posts: int = 20,
    settings: CatalogSettings = CatalogSettings(),
) -> DataFrame:
    """Suggest authors for the exclusion list who are mostly mentioned without any of their books."""
    inputs = Inputs(spark, input_dir, settings)
    author_mentions = reception.count_author_mentions(
        views.catalog(inputs), inputs.spread("posts")
    )
    name_posts = col("name_posts")
    candidates = author_mentions.filter(
        (name_posts >= min_posts) & (2 * col("book_posts") < name_posts)
    )
    return flag_blocked_authors(candidates, inputs.read("blocked_authors"))


def work_mention_totals(
    spark: SparkSession,
    input_dir: str,
    week_end: datetime = WEEK_END,
    settings: CatalogSettings = CatalogSettings(),
) -> DataFrame:
    """Count the week's distinct posts mentioning each work, across all its spelling variants."""
    posts = filter_posts_by_week(Inputs(spark, input_dir).spread("posts"), week_end)
    return reception.work_totals(edition_clusters(spark, input_dir, settings), posts)
