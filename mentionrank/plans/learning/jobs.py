"""Train models on posts and counts, and run batch inference."""

import logging
from datetime import datetime

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from mentionrank.defaults import WEEK, WEEK_END, CatalogSettings
from mentionrank.models import book_talk, forecast, recommender, topics
from mentionrank.operators.catalog import select_catalog
from mentionrank.operators.mentions import index_keys, match_posts
from mentionrank.plans import views
from mentionrank.session import materialize
from mentionrank.sources.datasets import resolve_run_stamp
from mentionrank.sources.inputs import Inputs
from mentionrank.sources.lake import Lake

log = logging.getLogger(__name__)


def train_post_classifier(
    inputs: Inputs, lake: Lake, run_stamp: str
) -> LogisticRegressionModel:
    """Train the post classifier and save it with its holdout metrics."""
    posts = inputs.read("posts").select("post_id", "text")
    labelled_posts = materialize(
        book_talk.with_labels(posts, inputs.read("post_labels")).distinct()
    )
    model = book_talk.train(labelled_posts)
    metrics = lake.book_talk.save(
        model, book_talk.evaluate_holdout(model, labelled_posts), run_stamp
    )
    log.info(
        "Post classifier %s on held-out labels: %s", run_stamp, metrics.first().asDict()
    )
    return model


def classify_book_posts(
    spark: SparkSession,
    input_dir: str,
    lake_dir: str | None = None,
    run_stamp: str | None = None,
) -> DataFrame:
    """Train a classifier on manual labels to identify posts about books, and score every post.

    Labelled posts whose ID is divisible by 5 are held out for evaluation.
    """
    inputs = Inputs(spark, input_dir)
    model = train_post_classifier(
        inputs, Lake(spark, lake_dir), resolve_run_stamp(run_stamp)
    )
    scores = book_talk.score(model, inputs.spread("posts")).select(
        "post_id", "score", "is_book"
    )
    scored_posts = book_talk.with_labels(
        scores.distinct(), inputs.read("post_labels"), "left"
    )
    return scored_posts.select("post_id", "role", "score", "is_book")


def forecast_book_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Forecast each book's latest weekly count from its history, alongside the actual count.

    An accurate forecast helps prioritize likely top books within the limited request quota.
    """
    return forecast.backtest(Inputs(spark, input_dir).read("book_counts"))


def recommend_books(
    spark: SparkSession, input_dir: str, training_cutoff: datetime = WEEK_END - WEEK
) -> DataFrame:
    """Recommend ten lesser-known books per account, using mentions before ``training_cutoff``."""
    inputs = Inputs(spark, input_dir)
    posts = inputs.spread("posts").filter(col("created_at") < lit(training_cutoff))
    matches = match_posts(
        posts.dropna(subset="author_id"), views.build_counted_key_index(inputs)
    )
    return recommender.recommend(matches.select("author_id", "query").distinct())


def reception_topics(
    spark: SparkSession,
    input_dir: str,
    num_topics: int = 16,
    settings: CatalogSettings = CatalogSettings(),
) -> DataFrame:
    """Fit a topic model on posts about books and return each mentioned book's topic distribution."""
    inputs = Inputs(spark, input_dir, settings)
    records = views.load_keyed_records(inputs)
    index = index_keys(select_catalog(records).select("query"))
    books, words = topics.aggregate_conversations(
        inputs.spread("posts"), index, records
    )
    return topics.compute_topic_distributions(books, words, num_topics)
