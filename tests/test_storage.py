import gzip
import io
import os
from pathlib import Path
from types import SimpleNamespace

import pandas as pd
import pytest

from mentionrank.operators.dashboard import get_reporting_period
from mentionrank.plans.catalog.metadata import export_frame_snapshots
from mentionrank.session import materialize, get_shared_folder
from mentionrank.sources.datasets import PublishedTable, SnapshotTable
from mentionrank.sources.exchange import (
    JsonExports,
    PublishedCsv,
    read_whole_files,
    register_table,
)
from mentionrank.sources.inputs import Inputs, SchemaError
from mentionrank.sources.lake import Lake
from tests.helpers import assert_same_rows, rows_of, utc

ID_SCHEMA = {"id": "bigint"}


def test_snapshot_overwrites_only_its_run_partition(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), ID_SCHEMA)
    table.write(spark.range(2), "001")
    table.write(spark.range(5), "002")
    table.write(spark.range(7, 8), "002")
    assert_same_rows(table.read_all(), [(0, "001"), (1, "001"), (7, "002")])


@pytest.mark.parametrize("stamp", ["", "..", "a/b", "*"])
def test_snapshot_rejects_path_unsafe_run_stamp(spark, tmp_path, stamp):
    with pytest.raises(ValueError, match="run stamp"):
        SnapshotTable(spark, str(tmp_path), ID_SCHEMA).write(spark.range(1), stamp)


def test_failed_publish_preserves_previous_version(spark, tmp_path):
    table = PublishedTable(spark, str(tmp_path / "table"), ID_SCHEMA)
    with pytest.raises(FileNotFoundError):
        table.read()
    table.publish(spark.range(1), "b")
    with pytest.raises(Exception, match="made-up failure"):
        table.publish(
            spark.range(9).where("if(id = 8, raise_error('made-up failure'), true)"),
            "c",
        )
    assert table.require().label == "b"
    table.publish(table.read().union(spark.range(5, 6)), "a")
    assert_same_rows(table.read(), [(0,), (5,)])
    table.clear("d")
    assert table.read().isEmpty()


def test_republishing_same_run_retains_two_versions(spark, tmp_path):
    table = PublishedTable(spark, str(tmp_path), ID_SCHEMA)
    for i in range(10):
        table.publish(table.read_or_empty().union(spark.range(i, i + 1, 1, 1)), "1")
    with pytest.raises(Exception, match="made-up failure"):
        table.publish(
            spark.range(1).where("raise_error('made-up failure') IS NULL"), "1"
        )
    assert len(list(tmp_path.iterdir())) == 2
    assert_same_rows(spark.read.parquet(table.require().folder), spark.range(10))


def test_csv_preserves_numeric_strings(spark, tmp_path):
    table = PublishedCsv(spark, str(tmp_path), {"text": "string", "n": "bigint"})
    table.publish(spark.sql("SELECT '007' AS text, 7L AS n"), "1")
    assert rows_of(table.register("csv_of_digits")) == [("007", 7)]


def test_csv_round_trips_strings_and_timestamps(spark, tmp_path):
    texts = [
        "",
        None,
        " a ",
        '"',
        'a,"b"',
        "\\",
        "a\r\nb\rc\n",
        "#x",
        "é𝒳",
        "null",
        "007",
        r"\N",
    ]
    rows = [(text, utc("2024-03-10T02:30:00.000001"), 2**40) for text in texts]
    table = PublishedCsv(
        spark, str(tmp_path), {"text": "string", "at": "timestamp", "n": "bigint"}
    )
    df = spark.createDataFrame(rows, "text string, at timestamp, n bigint")
    assert_same_rows(table.publish(df, "1"), rows)
    assert_same_rows(table.register("csv_round_trip"), rows)
    assert spark.table("csv_round_trip").dtypes == df.dtypes


def test_json_export_keeps_leading_zeros_and_ignores_other_files(spark, tmp_path):
    export = JsonExports(spark, str(tmp_path), {"isbn": "string"})
    export.write(
        spark.createDataFrame([("0156949601",)], "isbn string").coalesce(1), "1"
    )
    export_dir = Path(export.folder("1"))
    (export_dir / "notes.json").write_text('{"isbn": "1"}')
    (part_file,) = export_dir.glob("*.gz")
    assert gzip.decompress(part_file.read_bytes()) == b'{"isbn":"0156949601"}\n'
    assert rows_of(export.read("1")) == [("0156949601",)]


def test_pandas_reads_exported_metadata_files(spark, tiny_dir, lake_dir):
    books_df = export_frame_snapshots(spark, tiny_dir, lake_dir, "1", rows_per_file=100)
    files = Path(Lake(spark, lake_dir).metadata_files.folder("1")).glob("part-*")
    pandas_dfs = [
        pd.read_json(io.BytesIO(file.read_bytes()), dtype=False) for file in files
    ]
    assert max(map(len, pandas_dfs)) == 100
    isbns = {
        row_no: None if pd.isna(isbn) else isbn
        for row_no, isbn in pd.concat(pandas_dfs).isbn.items()
    }
    assert isbns == dict(rows_of(books_df, "row_no", "isbn"))


def test_reporting_period_uses_file_modification_time(spark, tmp_path):
    (tmp_path / "books.json").write_text("{\n}")
    os.utime(tmp_path / "books.json", (0, utc("2024-01-09").timestamp()))
    period_df = get_reporting_period(
        spark.range(12_345), read_whole_files(spark, str(tmp_path))
    )
    assert period_df.first().caption.startswith(
        "12,345 books tracked, January 2, 2024 00:00:00"
    )


def test_register_table_does_not_drop_managed_table(spark, tmp_path):
    spark.range(3).write.saveAsTable("someone_elses")
    with pytest.raises(ValueError, match="not an external table"):
        register_table(spark, "someone_elses", str(tmp_path), "parquet")
    assert spark.table("someone_elses").count() == 3


def test_schema_validation_reports_all_mismatches(spark, tmp_path):
    spark.range(1).selectExpr("'7' AS author_id").write.parquet(
        f"{tmp_path}/accounts.parquet"
    )
    with pytest.raises(
        SchemaError, match="author_id should be bigint.*username .* missing"
    ):
        Inputs(spark, str(tmp_path)).check("accounts")


def test_checkpoints_are_written_to_shared_folder(spark):
    shared_dir = Path(get_shared_folder(spark).removeprefix("file:"))
    checkpoint_dir = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    existing_checkpoints = set(checkpoint_dir.glob("rdd-*"))
    df = materialize(spark.range(3))
    assert (
        checkpoint_dir.is_relative_to(shared_dir)
        and set(checkpoint_dir.glob("rdd-*")) - existing_checkpoints
        and df.count() == 3
    )


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
