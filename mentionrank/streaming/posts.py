"""Streaming post deduplication, mention matching and ingestion into a date-partitioned table."""

from collections.abc import Iterator, Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count_if,
    isnull,
    lit,
    spark_partition_id,
    unix_micros,
    when,
    xxhash64,
)

from mentionrank.functions.numbers import integer_divide
from mentionrank.functions.text import is_blank
from mentionrank.functions.times import utc_date
from mentionrank.operators.containment import WordIndex
from mentionrank.operators.mentions import match_posts
from mentionrank.sources.datasets import AppendOnlyTable
from mentionrank.sources.inputs import Inputs
from mentionrank.sources.lake import Lake
from mentionrank.streaming.runner import TriggerConfig, StreamRun
from mentionrank.streaming.zone import SpeedLayer

# Repartition before writing if the output files would average fewer posts than this.
_MIN_POSTS_PER_FILE = 2000


def deduplicate_stream(
    stream: DataFrame, keys: Sequence[str], lateness: str | None = None
) -> DataFrame:
    """Deduplicate a stream on ``keys``, across micro-batches and restarts.

    Streaming deduplication has no map-side step, so a heavily duplicated row would overload one
    state partition. Duplicates within each Arrow batch are therefore dropped before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key_table = pa.table(
                {key: batch[key] for key in keys} | {"row": np.arange(len(batch))}
            )
            first_rows = key_table.group_by(keys, use_threads=False).aggregate(
                [("row", "min")]
            )
            yield batch.take(first_rows["row_min"].combine_chunks())

    pre_deduped_df = stream.mapInArrow(deduplicate_batches, stream.schema)
    if lateness:
        return pre_deduped_df.withWatermark("created_at", lateness).dropDuplicates(
            [*keys, "created_at"]
        )
    return pre_deduped_df.dropDuplicates(list(keys))


def build_mention_stream(
    run: StreamRun,
    posts: DataFrame,
    index: WordIndex,
    *columns: str,
    where: Column | None = None,
) -> DataFrame:
    """Return deduplicated mentions with ``post_id``, ``query``, ``created_at`` and ``columns``.

    An index too large to broadcast requires a self-join of the posts. In that case each micro-batch
    is matched as a static DataFrame, and the matches are streamed through a staging table. A
    checkpoint is tied to one set of keys and always uses the strategy chosen on its first run.
    """
    is_direct = (
        run.first_choice("way", "direct" if index.fits_broadcast else "relay")
        == "direct"
    )
    index = replace(index, fits_broadcast=index.fits_broadcast or is_direct)

    def find_mentions(df: DataFrame) -> DataFrame:
        matched_df = match_posts(df, index)
        matched_df = matched_df if where is None else matched_df.filter(where)
        return matched_df.select("post_id", "query", "created_at", *columns)

    if is_direct:
        return deduplicate_stream(
            find_mentions(posts), ["post_id", "query"], run.pace.lateness
        )

    column_types = dict(posts.dtypes + index.keys.dtypes)
    schema = {
        name: column_types[name]
        for name in ("post_id", "query", "created_at", *columns)
    }
    staging_table = AppendOnlyTable(run.spark, f"{run.folder}/relay", schema)
    staged_stream = staging_table.stream()
    run.start(
        "matches",
        posts,
        lambda batch_df, _: staging_table.append(find_mentions(batch_df)),
    )
    return deduplicate_stream(staged_stream, ["post_id", "query"], run.pace.lateness)


def validate_posts(posts: DataFrame) -> DataFrame:
    """Add the validation ``verdict``, UTC creation date ``post_day`` and ingestion ``delay_ms``."""
    verdict = when(isnull("created_at"), "no_time").when(is_blank("text"), "no_text")
    delay_ms = integer_divide(
        unix_micros("received_at") - unix_micros("created_at"), 1000
    )
    return posts.withColumns(
        {
            "verdict": verdict.otherwise("ok"),
            "delay_ms": delay_ms,
            "post_day": utc_date("created_at"),
        }
    )


def stream_ingest_posts(
    spark: SparkSession,
    input_dir: str,
    lake_dir: str | None = None,
    trigger: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Ingest posts exactly once, partitioning valid ones by creation date and quarantining the rest.

    Writes are idempotent: each micro-batch has its own directories, which a replay overwrites.

    Deduplication already distributes posts evenly by ID, so each task writes its rows directly, one
    file per day. A micro-batch is repartitioned only if that would produce small files.
    """
    if trigger.lateness:
        raise ValueError(
            "every post is landed, however late, so this job takes no lateness"
        )
    lake = Lake(spark, lake_dir)
    speed_layer = SpeedLayer(lake)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_valid = col("verdict") == "ok"
        metrics = Observation()
        file_count = approx_count_distinct(when(is_valid, xxhash64("task", "post_day")))
        validated_df = (
            validate_posts(batch_df)
            .withColumns({"batch": lit(batch_id), "task": spark_partition_id()})
            .observe(
                metrics, count_if(is_valid).alias("posts"), file_count.alias("files")
            )
            .persist()
        )
        try:
            speed_layer.rejected_posts.write(
                validated_df.filter(~is_valid), str(batch_id)
            )
            valid_df = validated_df.filter(is_valid)
            if metrics.get["posts"] < _MIN_POSTS_PER_FILE * metrics.get["files"]:
                # Range partitioning splits large days across tasks and keeps small days in one file.
                valid_df = valid_df.repartitionByRange("post_day", "post_id")
            speed_layer.posts.write_runs(valid_df, "batch", under=["post_day"])
        finally:
            validated_df.unpersist()

    with StreamRun(Inputs(spark, input_dir), lake, "posts", trigger) as run:
        run.start(
            "land", deduplicate_stream(run.source("posts"), ["post_id"]), write_batch
        )
    ingested_df = speed_layer.posts.read_all().union(
        speed_layer.rejected_posts.read_all()
    )
    return ingested_df.select("post_id", "verdict", "post_day", "delay_ms")
