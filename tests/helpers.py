"""Helpers for writing test inputs and comparing results."""

from collections import Counter
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from mentionrank.definitions import load_sql_definition
from mentionrank.operators.containment import BROADCAST_BYTES, HOT_ANCHOR_THRESHOLD
from mentionrank.sources.datasets import Dataset
from mentionrank.sources.schemas import INPUTS

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}

# Forces small tables through the large-input code paths: multiple partitions and no broadcasts.
LARGE_INPUT_SETTINGS = {
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    BROADCAST_BYTES: "0",
    HOT_ANCHOR_THRESHOLD: "8",
}


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def add_file(input_dir: Path | str, table: str, rows: list[dict]) -> None:
    """Append a Parquet file to a table. Columns missing from a row are null."""
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in INPUTS[table].items()}
    )
    table_dir = Path(input_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    name = f"part-{len(list(table_dir.iterdir()))}.parquet"
    # Write to a hidden file and rename it, so that a running stream never reads a partial file.
    pq.write_table(pa.Table.from_pylist(rows, schema), table_dir / f".{name}")
    (table_dir / f".{name}").rename(table_dir / name)


def write_tables(input_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables to ``input_dir``. Unspecified tables are empty."""
    for table in INPUTS:
        add_file(input_dir, table, tables.get(table, []))
    return str(input_dir)


def query_duckdb(input_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for table in INPUTS:
            path = Path(input_dir) / f"{table}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {table} AS FROM read_parquet('{files}')")
        return connection.sql(sql).to_arrow_table()


def run_reference_sql(job_name: str, input_dir: str) -> pa.Table:
    """Run a job's SQL definition in DuckDB against ``input_dir``."""
    return query_duckdb(input_dir, load_sql_definition(job_name))


def _to_comparable(value):
    if isinstance(value, float):
        return float(f"{value:.12g}")
    return tuple(value) if isinstance(value, list) else value


def rows_of(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, with timestamps in UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    table = table.select(columns) if columns else table
    values = [
        [_to_comparable(value) for value in column.to_pylist()]
        for column in table.columns
    ]
    return list(zip(*values, strict=True))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | list
) -> None:
    """Assert that both inputs have the same rows, including duplicates, ignoring order."""
    actual_counts = Counter(rows_of(actual))
    expected_counts = Counter(
        expected if isinstance(expected, list) else rows_of(expected)
    )
    surplus = list(actual_counts - expected_counts)[:3]
    missing = list(expected_counts - actual_counts)[:3]
    assert not surplus and not missing, f"surplus: {surplus}\nmissing: {missing}"


def new_isolated_session(spark: SparkSession, settings: dict[str, str]) -> SparkSession:
    """Create a separate session so that ``settings`` do not leak into other tests."""
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


@contextmanager
def failing_writes_to(dataset):
    original_save = Dataset._save

    def save_or_fail(self, writer, folder):
        if self.path == dataset.path:
            raise OSError("made-up failure")
        original_save(self, writer, folder)

    with mock.patch.object(Dataset, "_save", save_or_fail):
        yield


def final_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
