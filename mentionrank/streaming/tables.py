"""A keyed table that streams can upsert into."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from mentionrank.operators.ordering import Order, first_per_key
from mentionrank.sources import files
from mentionrank.sources.datasets import AppendOnlyTable, PublishedTable, Version
from mentionrank.sources.schemas import Schema


class UpsertTable:
    """A merge-on-read table with one row per key: the first by ``order`` across all upserts.

    Precedence depends on ``order`` rather than arrival time, so replayed or reordered batches do
    not change the result. Each batch appends only its own rows to a change log, which readers merge
    with the base snapshot. Once the log reaches the size of the base, both are compacted into a new
    base, which keeps the write cost proportional to the input.
    """

    batches_between_checks = 16

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        keys: Sequence[str],
        order: Order,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.keys = keys
        self.order = order
        self._base = PublishedTable(spark, f"{path}/base", schema)

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        base = self._base.current()
        change_log = self._changes(base)
        change_log.append(df)
        if (batch_id + 1) % self.batches_between_checks == 0:
            base_size = files.size_in_bytes(self.spark, base.folder) if base else 0
            if (
                files.size_in_bytes(self.spark, change_log.path, stop_at=base_size)
                >= base_size
            ):
                self._base.publish(self.read(), f"batch-{batch_id}")

    def best_rows(self, df: DataFrame) -> DataFrame:
        """Return the first row per key by ``order``. Useful for batches with duplicate keys."""
        return first_per_key(df.select(*self.schema), self.keys, self.order)

    def read(self) -> DataFrame:
        base = self._base.current()
        changes_df = self._changes(base).read()
        return self.best_rows(
            changes_df.union(self._base.read(base)) if base else changes_df
        )

    def _changes(self, base: Version | None) -> AppendOnlyTable:
        base_name = base.name if base else "start"
        return AppendOnlyTable(
            self.spark, f"{self.path}/changes/{base_name}", self.schema
        )
