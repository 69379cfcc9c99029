"""Readers for input tables, each a ``<table>.parquet`` file or directory under one root."""

from pyspark.sql import DataFrame, SparkSession

from mentionrank.defaults import CatalogSettings
from mentionrank.sources import files
from mentionrank.sources.schemas import INPUT_FILE, INPUTS, to_ddl

# Below this size per core, a table has too few row groups to use every core, especially after a
# time filter has pruned most of them.
_SUFFICIENT_BYTES_PER_CORE = 16 << 20
# Below this size, the shuffle costs more than parallel parsing saves.
_MIN_REPARTITION_BYTES = 512 << 10

# Maps a declared type to a stored type that can be read as it without loss.
_COMPATIBLE_TYPES = {"bigint": "int", "timestamp": "timestamp_ntz"}


class SchemaError(ValueError):
    """Raised when an input table is missing a declared column or has an incompatible type."""


class Inputs:
    """Reads the tables in an input directory using their declared schemas.

    ``settings`` identifies the retailer and service the data refers to, and how books are keyed.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        settings: CatalogSettings = CatalogSettings(),
    ):
        self.spark = spark
        self.settings = settings
        self.folder = str(input_dir).rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        return self.spark.read.schema(to_ddl(INPUTS[table])).parquet(self.path(table))

    def listing(self, table: str) -> DataFrame:
        """List a table's files as ``file_path``, ``file_size`` and ``file_modification_time``."""
        files_df = self.spark.read.format("binaryFile").load(self.path(table))
        return files_df.select(*[f"_metadata.{column}" for column in INPUT_FILE])

    def spread(self, table: str) -> DataFrame:
        """Read a table whose rows are expensive to parse, repartitioning to use every core.

        The shuffle is skipped for tiny tables and for those large enough to give each core a split.
        """
        return self._over_all_cores(table, self.read(table))

    def stream(self, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
        """Read a table as a stream, picking up new files as they arrive in its directory."""
        reader = self.spark.readStream.schema(to_ddl(INPUTS[table]))
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        # By default, Spark ignores files more than a week older than the newest one seen.
        reader = reader.option("maxFileAge", "36500d")
        if files.is_folder(self.spark, self.path(table)):
            return reader.parquet(self.path(table))
        # The streaming file source only accepts a single file as a glob pattern.
        return self._over_all_cores(
            table, reader.parquet(f"{self.folder}/{{{table}.parquet}}")
        )

    def check(self, *tables: str) -> None:
        """Validate the tables' schemas, raising a ``SchemaError`` that lists every mismatch."""
        errors = []
        for table in tables:
            actual_types = dict(self.spark.read.parquet(self.path(table)).dtypes)
            errors += [
                f"{table}.{column} should be {dtype}, but is {actual_types.get(column, 'missing')}"
                for column, dtype in INPUTS[table].items()
                if actual_types.get(column)
                not in (dtype, _COMPATIBLE_TYPES.get(dtype, dtype))
            ]
        if errors:
            raise SchemaError("; ".join(errors))

    def _over_all_cores(self, table: str, df: DataFrame) -> DataFrame:
        num_cores = self.spark.sparkContext.defaultParallelism
        max_bytes = num_cores * _SUFFICIENT_BYTES_PER_CORE
        size_bytes = files.size_in_bytes(
            self.spark, self.path(table), stop_at=max_bytes
        )
        return (
            df.repartition(num_cores)
            if _MIN_REPARTITION_BYTES <= size_bytes < max_bytes
            else df
        )
