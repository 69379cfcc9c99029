"""Exchange formats for external tools: gzipped JSON Lines, whole-file JSON, CSV and SQL tables."""

import threading
import uuid

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StringType, StructField, StructType

from mentionrank.sources.datasets import PublishedTable, SnapshotTable
from mentionrank.sources.schemas import Schema, to_ddl

# Chosen so that all timestamps and strings round-trip unchanged.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}

# Nulls are written as empty fields and empty strings as "". Spark's reader only distinguishes them
# when given a different nullValue, so use a sentinel that never occurs in the data.
_CSV_READ_OPTIONS = {**CSV_OPTIONS, "nullValue": uuid.uuid4().hex}

# All sessions in a Spark application share one catalog.
_CATALOG_LOCK = threading.Lock()


def read_json_lines(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read the ``.gz`` JSON Lines files in a directory, ignoring all other files."""
    return spark.read.schema(to_ddl(schema)).option("pathGlobFilter", "*.gz").json(path)


def read_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a file or directory as one row per file: ``path``, ``modified_at`` and ``body``."""
    return spark.read.text(path, wholetext=True).selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_modification_time AS modified_at",
        "value AS body",
    )


def register_table(
    spark: SparkSession,
    name: str,
    folder: str,
    source: str,
    schema: StructType | None = None,
    **options: str,
) -> DataFrame:
    """Register ``folder`` as the external table ``name``, inferring the schema if none is given.

    An existing external table is replaced and its files are kept. Any other name conflict raises
    ``ValueError``, because dropping a managed table would delete its data.
    """
    with _CATALOG_LOCK:
        if spark.catalog.tableExists(name):
            if spark.catalog.getTable(name).tableType != "EXTERNAL":
                raise ValueError(f"{name} already exists and is not an external table")
            spark.sql("DROP TABLE IDENTIFIER(:name)", {"name": name})
        return spark.catalog.createTable(name, folder, source, schema, **options)


class JsonExports(SnapshotTable):
    """Snapshots stored as gzipped JSON Lines."""

    def _save(self, writer: DataFrameWriter, path: str) -> None:
        writer.json(path, compression="gzip")

    def _load(self, path: str) -> DataFrame:
        return read_json_lines(self.spark, path, self.schema)


class FileExports(SnapshotTable):
    """Snapshots that store each row's ``body`` in its own file, read back as one row per file."""

    def _save(self, writer: DataFrameWriter, path: str) -> None:
        writer.option("maxRecordsPerFile", 1).text(path)

    def _load(self, path: str) -> DataFrame:
        return read_whole_files(self.spark, path)


class PublishedCsv(PublishedTable):
    """A published table stored as CSV files with a header."""

    def register(self, name: str) -> DataFrame:
        """Register the current version as the SQL table ``name`` and read it.

        The table schema is inferred from the files, but declared string columns stay strings even
        if every value looks numeric. The returned DataFrame is cast to the declared types.
        """
        path = self.require().folder
        inferred_df = self.spark.read.options(
            inferSchema="true", **_CSV_READ_OPTIONS
        ).csv(path)
        fields = [
            (
                StructField(field.name, StringType())
                if self.schema[field.name] == "string"
                else field
            )
            for field in inferred_df.schema
        ]
        schema = StructType(fields)
        df = register_table(self.spark, name, path, "csv", schema, **_CSV_READ_OPTIONS)
        return df.select(
            *[col(column).cast(dtype) for column, dtype in self.schema.items()]
        )

    def _save(self, writer: DataFrameWriter, path: str) -> None:
        writer.options(**CSV_OPTIONS).csv(path)

    def _load(self, path: str) -> DataFrame:
        return (
            self.spark.read.schema(to_ddl(self.schema))
            .options(**_CSV_READ_OPTIONS)
            .csv(path)
        )
