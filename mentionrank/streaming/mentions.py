"""Running mention counts and rankings from the post stream.

Counts are held in Spark's checkpointed state. Each micro-batch writes cumulative values rather than
increments, so replaying it after a restart is idempotent.

State and output tables are versioned by the key set loaded at startup. If the keys have changed,
the job recomputes a new version from all posts, so a restart always matches a fresh run.
"""

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    timestamp_micros,
    unix_micros,
)

from mentionrank.defaults import CatalogSettings
from mentionrank.models import book_talk
from mentionrank.operators.containment import WordIndex
from mentionrank.operators.counts import watermarks
from mentionrank.operators.dashboard import apply_deltas
from mentionrank.operators.joins import union_batches
from mentionrank.operators.leaderboard import select_top_books
from mentionrank.operators.mentions import (
    count_mentions_by_bucket,
    index_keys,
    count_rolling_mentions,
)
from mentionrank.plans import views
from mentionrank.plans.dashboard.figures import (
    read_published_board,
    ensure_board_version,
)
from mentionrank.plans.learning.jobs import train_post_classifier
from mentionrank.sources.datasets import resolve_run_stamp, content_hash
from mentionrank.sources.inputs import Inputs
from mentionrank.sources.lake import Lake
from mentionrank.sources.schemas import BOARD
from mentionrank.streaming.posts import build_mention_stream
from mentionrank.streaming.runner import TriggerConfig, StreamRun
from mentionrank.streaming.zone import SpeedLayer


def live_leaderboard(
    spark: SparkSession,
    input_dir: str,
    lake_dir: str | None = None,
    trigger: TriggerConfig = TriggerConfig(),
    settings: CatalogSettings = CatalogSettings(),
) -> DataFrame:
    """Re-rank the published top 100 as posts arrive, without adding or removing books.

    State is scoped to one leaderboard version. If restarted after a new version is published, the
    job recounts from that version's watermarks.
    """
    inputs = Inputs(spark, input_dir, settings)
    lake = Lake(spark, lake_dir)
    version = ensure_board_version(inputs, lake)
    index = index_keys(read_published_board(lake, version))

    def publish_leaderboard(deltas_df: DataFrame, _: int | None = None) -> None:
        # Use a union so the micro-batch is always fully consumed; otherwise its state is not
        # committed. Spark may skip one side of a join if the other is empty.
        leaderboard_df = (
            union_batches(index.keys, deltas_df.select("query", "delta"))
            .groupBy("query")
            .agg(
                *[
                    F.max(name).alias(name)
                    for name in (*BOARD, "delta")
                    if name != "query"
                ]
            )
        )
        lake.live_board.publish(
            apply_deltas(leaderboard_df.fillna({"delta": 0})), version.name
        )

    with StreamRun(inputs, lake, f"live_board/{version.name}", trigger) as run:
        if not lake.live_board.current(version.name):
            publish_leaderboard(lake.live_board.empty())
        run.start(
            "deltas", _running_deltas(run, index), publish_leaderboard, "complete"
        )
    return lake.live_board.read(lake.live_board.require(version.name))


def stream_mention_deltas(
    spark: SparkSession,
    input_dir: str,
    lake_dir: str | None = None,
    trigger: TriggerConfig = TriggerConfig(),
    settings: CatalogSettings = CatalogSettings(),
) -> DataFrame:
    """Maintain mention counts since the watermark for every counted book, not just the top 100."""
    inputs = Inputs(spark, input_dir, settings)
    lake = Lake(spark, lake_dir)
    index = index_keys(watermarks(views.latest_counts(inputs)))
    speed_layer = SpeedLayer(lake)
    state_version = content_hash(index.keys)
    table = speed_layer.deltas(state_version)
    with StreamRun(
        inputs, lake, speed_layer.begin("deltas", state_version), trigger
    ) as run:
        run.start("deltas", _running_deltas(run, index), table.upsert, "update")
    return table.read()


def stream_hourly_mentions(
    spark: SparkSession,
    input_dir: str,
    lake_dir: str | None = None,
    trigger: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Aggregate each counted book's mentions by event-time hour, including late-arriving posts."""
    inputs = Inputs(spark, input_dir)
    lake = Lake(spark, lake_dir)
    index = views.build_counted_key_index(inputs)
    speed_layer = SpeedLayer(lake)
    state_version = content_hash(index.keys)
    table = speed_layer.hourly_buckets(state_version)
    with StreamRun(
        inputs, lake, speed_layer.begin("hourly_buckets", state_version), trigger
    ) as run:
        posts_df = run.source("posts").dropna(subset="created_at")
        mentions_df = build_mention_stream(run, posts_df, index)
        run.start(
            "buckets", count_mentions_by_bucket(mentions_df), table.upsert, "update"
        )
    return table.read()


def stream_rolling_top_books(
    spark: SparkSession,
    input_dir: str,
    lake_dir: str | None = None,
    trigger: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain the top 100 of all counted books for each seven-day window ending at UTC midnight.

    Counts only increase, so a key can be in the new top 100 only if it was in the previous one or
    was just updated. Each micro-batch ranks those two sets without rereading the other counts.
    """
    inputs = Inputs(spark, input_dir)
    lake = Lake(spark, lake_dir)
    index = views.build_counted_key_index(inputs)
    speed_layer = SpeedLayer(lake)
    state_version = content_hash(index.keys)
    rankings_table = speed_layer.rolling_rankings(state_version)

    def update_rankings(updates_df: DataFrame, _: int) -> None:
        candidates_df = (
            select_top_books(updates_df, per=["window_end"])
            .unionByName(rankings_table.read_or_empty())
            .groupBy("window_end", "query")
            .agg(F.max("mentions").alias("mentions"))
        )
        rankings_table.publish(
            select_top_books(candidates_df, per=["window_end"]), state_version
        )

    with StreamRun(
        inputs, lake, speed_layer.begin("rolling_rankings", state_version), trigger
    ) as run:
        posts_df = run.source("posts").dropna(subset="created_at")
        counts_df = count_rolling_mentions(build_mention_stream(run, posts_df, index))
        # The checkpoint name reflects the state schema, as Spark cannot resume after it changes.
        run.start("rankings_by_span", counts_df, update_rankings, "update")
    return rankings_table.read_or_empty()


def stream_classified_mentions(
    spark: SparkSession,
    input_dir: str,
    lake_dir: str | None = None,
    trigger: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Count each book's total mentions and those the saved model classifies as book-related.

    Trains a classifier first if the lake has none. State is scoped to one model version so counts
    never mix models. If restarted after a new model is saved, the job recounts from scratch.
    """
    inputs = Inputs(spark, input_dir)
    lake = Lake(spark, lake_dir)
    if not lake.book_talk.current():
        train_post_classifier(inputs, lake, resolve_run_stamp(None))
    model_version = lake.book_talk.require()
    model = LogisticRegressionModel.load(lake.book_talk.model_folder(model_version))

    index = views.build_counted_key_index(inputs)
    speed_layer = SpeedLayer(lake)
    state_version = f"{model_version.name}-{content_hash(index.keys)}"
    table = speed_layer.classified_counts(state_version)
    with StreamRun(
        inputs, lake, speed_layer.begin("classified_counts", state_version), trigger
    ) as run:
        scored_posts_df = book_talk.score(model, run.source("posts"))
        counts_df = (
            build_mention_stream(run, scored_posts_df, index, "is_book")
            .groupBy("query")
            .agg(
                count("*").alias("mentions"), count_if("is_book").alias("book_mentions")
            )
        )
        run.start("counts", counts_df, table.upsert, "update")
    return table.read()


def _running_deltas(run: StreamRun, index: WordIndex) -> DataFrame:
    """Return each key's mention count and latest mention time at or after its ``watermark``."""
    event_time = col("created_at")
    (min_watermark_us,) = index.keys.agg(F.min(unix_micros("watermark"))).first()
    posts_df = run.source("posts").filter(
        event_time >= timestamp_micros(lit(min_watermark_us or 0))
    )
    return (
        build_mention_stream(
            run, posts_df, index, "watermark", where=event_time >= col("watermark")
        )
        .groupBy("query", "watermark")
        .agg(count("*").alias("delta"), F.max(event_time).alias("last_mention_at"))
    )
