"""Table storage patterns: append-only, per-run snapshots, and atomically published versions."""

import hashlib
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import UTC, datetime
from itertools import groupby

from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import bit_xor, count, xxhash64

from mentionrank.sources import files
from mentionrank.sources.schemas import Schema, to_ddl

_MARKER_TIME_FORMAT = "%Y%m%dT%H%M%S.%fZ"


def resolve_run_stamp(run_stamp: str | None) -> str:
    """Return ``run_stamp`` validated as a directory name, defaulting to the current UTC time."""
    if run_stamp is None:
        return datetime.now(UTC).strftime("%Y%m%d%H%M%S")
    if not re.fullmatch(r"[0-9A-Za-z_-]+", run_stamp):
        raise ValueError(
            f"a run stamp has only letters, digits, _ and -, unlike {run_stamp!r}"
        )
    return run_stamp


def fingerprint(parameters: tuple) -> str:
    """Return a short hash of the parameters used to build a table."""
    return hashlib.sha256(repr(parameters).encode()).hexdigest()[:16]


def content_hash(df: DataFrame) -> str:
    """Return a short, order-independent hash of the rows. Assumes there are no duplicates."""
    return fingerprint(tuple(df.agg(count("*"), bit_xor(xxhash64("*"))).first()))


@dataclass(frozen=True)
class Dataset:
    """A directory with a declared schema. Parquet unless ``_save`` and ``_load`` are overridden."""

    spark: SparkSession
    path: str
    schema: Schema
    partition_by: tuple[str, ...] = ()

    def empty(self) -> DataFrame:
        columns = [
            f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in self.schema.items()
        ]
        return self.spark.range(0).selectExpr(*columns)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        marker_option = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
        writer = df.select(*self.schema).write.partitionBy(list(self.partition_by))
        return writer.option(marker_option, "true").option(
            "partitionOverwriteMode", "static"
        )

    def _save(self, writer: DataFrameWriter, path: str) -> None:
        writer.parquet(path)

    def _load(self, path: str) -> DataFrame:
        return (
            self.spark.read.schema(to_ddl(self.schema))
            .parquet(path)
            .select(*self.schema)
        )


class AppendOnlyTable(Dataset):
    """An append-only table that supports batch and streaming reads."""

    def append(self, df: DataFrame) -> None:
        self._save(self._writer(df).mode("append"), self.path)

    def read(self) -> DataFrame:
        return (
            self._load(self.path)
            if files.is_folder(self.spark, self.path)
            else self.empty()
        )

    def stream(self) -> DataFrame:
        """Read existing and newly appended rows as a stream."""
        if not files.is_folder(self.spark, self.path):
            self.append(self.empty())
        return self.spark.readStream.schema(to_ddl(self.schema)).parquet(self.path)


class SnapshotTable(Dataset):
    """A table with one snapshot partition per run. Each run overwrites only its own partition."""

    def folder(self, run_stamp: str) -> str:
        return f"{self.path}/run_stamp={resolve_run_stamp(run_stamp)}"

    def read(self, run_stamp: str) -> DataFrame:
        return self._load(self.folder(run_stamp))

    def read_all(self) -> DataFrame:
        """Read all snapshots, including the ``run_stamp`` partition column."""
        stamped_table = replace(self, schema={**self.schema, "run_stamp": "string"})
        exists = files.is_folder(self.spark, self.path)
        return stamped_table._load(self.path) if exists else stamped_table.empty()

    def read_under(self, partition_col: str, values: Sequence[str]) -> DataFrame:
        """Read the given partitions written by ``write_runs``, without listing the others."""
        paths = [f"{self.path}/{partition_col}={value}" for value in values]
        existing = [path for path in paths if files.is_folder(self.spark, path)]
        reader = self.spark.read.schema(to_ddl(self.schema)).option(
            "basePath", self.path
        )
        return (
            reader.parquet(*existing).select(*self.schema) if existing else self.empty()
        )

    def write(self, df: DataFrame, run_stamp: str) -> DataFrame:
        """Overwrite one run's snapshot and read it back."""
        self._save(self._writer(df).mode("overwrite"), self.folder(run_stamp))
        return self.read(run_stamp)

    def write_runs(
        self, df: DataFrame, run_col: str, under: Sequence[str] = ()
    ) -> None:
        """Write all runs in ``run_col`` in one pass, using dynamic partition overwrite.

        The table is partitioned by the ``under`` columns first, if any, and then by run.
        """
        stamped_df = df.select(*self.schema, df[run_col].alias("run_stamp"))
        writer = stamped_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        self._save(writer.partitionBy(*under, "run_stamp"), self.path)

    def resume(
        self, run_stamp: str, made_with: tuple, compute: Callable[[], DataFrame]
    ) -> DataFrame:
        """Reuse the run's snapshot if it completed with the same parameters, or else compute it."""
        snapshot_dir = self.folder(run_stamp)
        marker = f"_made-with-{fingerprint(made_with)}"
        if marker not in files.entries(self.spark, snapshot_dir):
            self.write(compute(), run_stamp)
            files.write_marker(self.spark, snapshot_dir, marker)
        return self.read(run_stamp)


@dataclass(frozen=True)
class Version:
    """A committed version of a published table.

    ``label`` is set by the writer, usually to its run stamp. ``number`` is the label's sequence
    number in publication order, and ``turn`` is the revision number within that label.
    """

    folder: str
    number: int
    turn: int
    label: str
    published_at: datetime
    made_with: str

    @property
    def name(self) -> str:
        return f"{self.number:08d}_{self.turn}-{self.label}"


class PublishedTable(Dataset):
    """A versioned table that is replaced atomically, so readers never see a partial write.

    Each run writes to its own directory, and readers use the latest committed version. A failed
    write therefore leaves the previous version intact, and a job can read the table it replaces.
    Reruns and streams that republish under one label alternate between two directories. Runs never
    delete each other's versions; cleanup is left to the storage retention policy.
    """

    def current(self, label: str | None = None) -> Version | None:
        """Return the latest committed version, if any, optionally filtered by ``label``."""
        dir_names = [
            name for name in self._names() if label in (None, name.partition("-")[2])
        ]
        for _, slots in groupby(reversed(dir_names), lambda name: name[:8]):
            if versions := [
                version for version in map(self._version, slots) if version
            ]:
                return max(versions, key=lambda version: version.turn)
        return None

    def is_current(self, label: str, made_with: tuple) -> bool:
        """Return whether the current version was published with this label and these parameters."""
        latest = self.current()
        return latest is not None and (latest.label, latest.made_with) == (
            label,
            fingerprint(made_with),
        )

    def require(self, label: str | None = None) -> Version:
        """Like ``current``, but raise ``FileNotFoundError`` if no version is found."""
        version = self.current(label)
        if version is None:
            description = f"version {label}" if label else "version"
            raise FileNotFoundError(
                f"no complete {description} has been published at {self.path}"
            )
        return version

    def read(self, version: Version | None = None) -> DataFrame:
        return self._load((version or self.require()).folder)

    def read_or_empty(self) -> DataFrame:
        version = self.current()
        return self.read(version) if version else self.empty()

    def publish(
        self,
        df: DataFrame,
        label: str,
        made_with: tuple = (),
        published_at: datetime | None = None,
    ) -> DataFrame:
        """Publish ``df`` as a new version and read it back. ``published_at`` defaults to now."""
        version_dir, revision = self._next_slot(label)
        self._save(self._writer(df).mode("overwrite"), version_dir)
        self._seal(version_dir, revision, made_with, published_at)
        return self._load(version_dir)

    def clear(self, label: str) -> None:
        """Publish an empty version, unless the table has never been published."""
        if self.current():
            self.publish(self.empty(), label)

    def _next_slot(self, label: str) -> tuple[str, int]:
        """Return a directory exclusive to this label and unused by readers, and its revision."""
        latest = self.current()
        if latest and latest.label == label:
            dir_a, dir_b = (
                f"{self.path}/{latest.number:08d}{slot}-{label}" for slot in "ab"
            )
            return dir_b if latest.folder == dir_a else dir_a, latest.turn + 1
        return (
            f"{self.path}/{latest.number + 1 if latest else 1:08d}a-{resolve_run_stamp(label)}",
            0,
        )

    def _seal(
        self, path: str, revision: int, made_with: tuple, published_at: datetime | None
    ) -> None:
        timestamp = (
            (published_at or datetime.now(UTC))
            .astimezone(UTC)
            .strftime(_MARKER_TIME_FORMAT)
        )
        files.write_marker(
            self.spark,
            path,
            f"_published-{revision}-{timestamp}-{fingerprint(made_with)}",
        )

    def _version(self, dir_name: str) -> Version | None:
        path = f"{self.path}/{dir_name}"
        label = dir_name.partition("-")[2]
        for entry in files.entries(self.spark, path):
            if entry.startswith("_published-"):
                _, revision, timestamp, made_with = entry.split("-")
                published_at = datetime.fromisoformat(timestamp)
                return Version(
                    path,
                    int(dir_name[:8]),
                    int(revision),
                    label,
                    published_at,
                    made_with,
                )
        return None

    def _names(self) -> list[str]:
        names = files.entries(self.spark, self.path)
        return [name for name in names if re.match(r"\d{8}[ab]-", name)]


class PublishedModel(PublishedTable):
    """A Spark ML model, published together with its evaluation metrics table."""

    def save(self, model: MLWritable, metrics_df: DataFrame, label: str) -> DataFrame:
        """Publish a model and return its stored metrics."""
        version_dir, revision = self._next_slot(label)
        self._save(self._writer(metrics_df).mode("overwrite"), version_dir)
        model.save(f"{version_dir}/_model")
        self._seal(version_dir, revision, (), None)
        return self._load(version_dir)

    def model_folder(self, version: Version | None = None) -> str:
        """Return the model directory for ``version``, defaulting to the current version."""
        return f"{(version or self.require()).folder}/_model"
