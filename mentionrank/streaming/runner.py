"""Query lifecycle, trigger configuration and checkpointing for streaming jobs."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from mentionrank.session import is_local
from mentionrank.sources import files
from mentionrank.sources.inputs import Inputs
from mentionrank.sources.lake import Lake

# Defaults that the session can override. RocksDB keeps state on disk instead of on the heap, and
# changelog checkpointing uploads only the changes from each micro-batch.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# On a local disk, Hadoop's FileContext API spawns several processes for every rename.
_LOCAL_DISK_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger, batch size and watermark settings for a streaming job.

    ``interval``: the processing-time trigger interval (``"1 minute"``). If unset, the job processes
    all available input and returns; the next run resumes from the checkpoint.

    ``files_per_batch``: the maximum number of input files per micro-batch.

    ``lateness``: the watermark delay (``"4 days"``). Posts created this long before the newest one
    are dropped, and state that only they could affect is evicted. If unset, results are exact
    however late a post arrives, and state grows by one entry per mention. It cannot be changed on
    a restart.
    """

    interval: str | None = None
    files_per_batch: int | None = 1000
    lateness: str | None = None


class StreamRun:
    """Manages the streaming queries of one job and their checkpoint directory in the lake.

    As a context manager, it waits for the queries to terminate and stops all of them if one fails.
    """

    def __init__(self, inputs: Inputs, lake: Lake, name: str, pace: TriggerConfig):
        self.spark = inputs.spark
        self.inputs = inputs
        self.folder = f"{lake.root}/checkpoints/{name}"
        self.pace = pace
        self._queries: list[StreamingQuery] = []

    def __enter__(self) -> "StreamRun":
        return self

    def __exit__(self, exc_type, *_) -> None:
        try:
            while exc_type is None and self._queries:
                if any(query.awaitTermination(1) for query in self._queries):
                    break
        finally:
            for query in self._queries:
                query.stop()

    def source(self, table: str) -> DataFrame:
        return self.inputs.stream(table, self.pace.files_per_batch)

    def first_choice(self, name: str, value: str) -> str:
        """Persist ``value`` on the first run and return the stored value on every run.

        Use this for settings that the checkpoint depends on.
        """
        marker_dir = f"{self.folder}/{name}"
        if not files.entries(self.spark, marker_dir):
            files.write_marker(self.spark, marker_dir, value)
        return files.entries(self.spark, marker_dir)[0]

    def start(
        self,
        name: str,
        stream: DataFrame,
        on_batch: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> None:
        """Start a ``foreachBatch`` query. A restart may replay the last batch to ``on_batch``."""
        interval = self.pace.interval
        writer = (
            stream.writeStream.outputMode(mode)
            .option("checkpointLocation", f"{self.folder}/{name}")
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
            .foreachBatch(on_batch)
        )
        settings = dict(_STATE_SETTINGS)
        if is_local(self.spark):
            # Each state partition is a separate RocksDB instance; 200 is too many for one machine.
            settings["spark.sql.shuffle.partitions"] = (
                self.spark.sparkContext.defaultParallelism
            )
        if files.is_on_local_disk(self.spark, self.folder):
            settings |= _LOCAL_DISK_SETTINGS
        with _temporary_conf_defaults(self.spark, settings):
            self._queries.append(writer.start())
        if not interval:
            self._queries[-1].awaitTermination()


def with_cached_batch(
    on_batch: Callable[[DataFrame, int], None],
) -> Callable[[DataFrame, int], None]:
    """Wrap ``on_batch`` to cache each micro-batch, so multiple actions do not recompute it."""

    def wrapper(batch_df: DataFrame, batch_id: int) -> None:
        try:
            on_batch(batch_df.persist(), batch_id)
        finally:
            batch_df.unpersist()

    return wrapper


@contextmanager
def _temporary_conf_defaults(spark: SparkSession, settings: dict) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys. A query copies them when it starts."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
