"""Streaming jobs for the counting service's traffic, which may arrive out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    explode,
    lit,
    timestamp_micros,
    unix_micros,
)

from mentionrank.functions.times import HOUR, shift_timestamp, utc_date
from mentionrank.operators import replies
from mentionrank.operators.joins import skew_aware_join
from mentionrank.operators.request_queue import match_first_replies, traffic
from mentionrank.session import run_concurrently
from mentionrank.sources.inputs import Inputs
from mentionrank.sources.lake import Lake
from mentionrank.streaming.runner import TriggerConfig, StreamRun, with_cached_batch
from mentionrank.streaming.zone import SpeedLayer


def stream_count_upserts(
    spark: SparkSession,
    input_dir: str,
    lake_dir: str | None = None,
    trigger: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Upsert each request's latest count and watermark. Late rows never overwrite newer ones."""
    lake = Lake(spark, lake_dir)
    table = SpeedLayer(lake).latest_counts

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(table.best_rows(batch_df), batch_id)

    with StreamRun(Inputs(spark, input_dir), lake, "latest_counts", trigger) as run:
        run.start("latest", run.source("book_counts"), upsert_batch)
    return table.read()


def stream_count_responses(
    spark: SparkSession,
    input_dir: str,
    lake_dir: str | None = None,
    trigger: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Upsert the latest value of each time bucket in the count responses, and route failures.

    Rate-limited responses go to the retry table, and all other failures to the dead-letter table.
    """
    lake = Lake(spark, lake_dir)
    speed_layer = SpeedLayer(lake)
    table = speed_layer.reported_buckets

    def route_responses(batch_df: DataFrame, batch_id: int) -> None:
        buckets_df = table.best_rows(replies.explode_count_buckets(batch_df).dropna())
        routed_df = replies.with_routes(batch_df)
        run_concurrently(
            batch_df.sparkSession,
            lambda: table.upsert(buckets_df, batch_id),
            lambda: speed_layer.retries.write(
                routed_df.filter("route = 'retry'"), str(batch_id)
            ),
            lambda: speed_layer.dead_letters.write(
                routed_df.filter("route = 'error'"), str(batch_id)
            ),
        )

    with StreamRun(Inputs(spark, input_dir), lake, "reported_buckets", trigger) as run:
        run.start(
            "buckets",
            run.source("api_responses").filter("kind = 'counts'"),
            route_responses,
        )
    return table.read().drop("received_at", "pos")


def stream_request_answers(
    spark: SparkSession,
    input_dir: str,
    lake_dir: str | None = None,
    trigger: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Match each request message to the first response received within an hour.

    Either stream may lag the other by any amount, so no watermark could bound a stream-stream
    join. Instead, both are written to one event log, partitioned by day and batch so that replays
    are idempotent. Each micro-batch searches the log for matches, limited to its own requests and
    to within an hour of its own time range.
    """
    lake = Lake(spark, lake_dir)
    speed_layer = SpeedLayer(lake)

    def match_responses(batch_df: DataFrame, batch_id: int) -> None:
        join_keys = ["run_id", "request_url"]
        bounds_df = batch_df.select(
            explode(array(shift_timestamp("at", -HOUR), shift_timestamp("at", HOUR)))
        )
        day = utc_date("col").cast("string")
        micros = unix_micros("col")
        days, *bounds = bounds_df.agg(
            collect_set(day), F.min(micros), F.max(micros)
        ).first()
        if not days:
            return
        speed_layer.traffic.write_runs(
            batch_df.withColumn("batch", lit(batch_id)), "batch", under=["day"]
        )
        start_ts, end_ts = (timestamp_micros(lit(bound)) for bound in bounds)
        candidates_df = speed_layer.traffic.read_under("day", days).filter(
            col("at").between(start_ts, end_ts)
        )
        affected_df = skew_aware_join(
            candidates_df,
            batch_df.select(*join_keys).distinct(),
            join_keys,
            "left_semi",
        )
        speed_layer.message_states.upsert(
            match_first_replies(affected_df, HOUR), batch_id
        )

    with StreamRun(Inputs(spark, input_dir), lake, "message_states", trigger) as run:
        events_df = traffic(run.source("count_requests"), run.source("api_responses"))
        run.start(
            "states",
            events_df.withColumn("day", utc_date("at")),
            with_cached_batch(match_responses),
        )
    return speed_layer.message_states.read()
