"""Ingest book metadata from snapshot files, lookup runs and new API responses."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from mentionrank.operators import metadata
from mentionrank.operators.catalog import ARRIVAL_ORDER
from mentionrank.operators.ordering import number_rows
from mentionrank.operators.replies import parse_metadata_records
from mentionrank.sources.datasets import resolve_run_stamp
from mentionrank.sources.inputs import Inputs
from mentionrank.sources.lake import Lake

log = logging.getLogger(__name__)

_MAX_LOGGED_PATHS = 10


def read_frame_snapshots(
    spark: SparkSession,
    input_dir: str,
    lake_dir: str | None = None,
    run_stamp: str | None = None,
) -> DataFrame:
    """Parse earlier runs' column-oriented JSON metadata files into typed book rows.

    Unreadable files are skipped. All are listed in the quarantine, and the first few are logged.
    """
    files = Inputs(spark, input_dir).spread("snapshot_files")
    report = Lake(spark, lake_dir).unreadable_files
    skipped = report.publish(
        metadata.unreadable_files(files), resolve_run_stamp(run_stamp)
    )
    if paths := [row.path for row in skipped.take(_MAX_LOGGED_PATHS)]:
        log.warning(
            "Skipped unreadable files, such as %s; see %s",
            ", ".join(paths),
            report.path,
        )
    return metadata.parse_frame_files(files)


def export_frame_snapshots(
    spark: SparkSession,
    input_dir: str,
    lake_dir: str | None = None,
    run_stamp: str | None = None,
    rows_per_file: int = 2000,
) -> DataFrame:
    """Write lookup metadata as column-oriented JSON files and return the rows read back from them.

    The format matches earlier runs' files and the pandas default. Rows are indexed in arrival
    order, and the index continues across files.
    """
    books = Inputs(spark, input_dir).read("raw_books").drop("lang", "synopsis")
    bodies = metadata.format_frame_files(
        number_rows(books, ARRIVAL_ORDER, "row_no"), rows_per_file
    )
    files = Lake(spark, lake_dir).metadata_files.write(
        bodies, resolve_run_stamp(run_stamp)
    )
    return metadata.parse_frame_files(files).drop("path")


def parse_metadata_responses(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flatten the ingested bulk lookup responses into typed book records."""
    return parse_metadata_records(Inputs(spark, input_dir).read("api_responses"))


def union_metadata_batches(spark: SparkSession, input_dir: str) -> DataFrame:
    """Union and deduplicate metadata from all three sources, counting each record's copies."""
    inputs = Inputs(spark, input_dir)
    return metadata.deduplicate_books(
        inputs.read("raw_books"),
        metadata.parse_frame_files(inputs.spread("snapshot_files")),
        parse_metadata_records(inputs.read("api_responses")),
    )


def upsert_book_metadata(
    spark: SparkSession,
    input_dir: str,
    lake_dir: str | None = None,
    run_stamp: str | None = None,
) -> DataFrame:
    """Upsert newly fetched metadata into the master table, which has one record per ISBN.

    A missing master table is first seeded with the latest lookup record per ISBN. The result is
    published as a new version, so the previous one stays readable if the job fails midway.
    """
    inputs = Inputs(spark, input_dir)
    stamp = resolve_run_stamp(run_stamp)
    master = Lake(spark, lake_dir).master
    if not master.current():
        seed = metadata.get_latest_per_isbn(
            inputs.read("raw_books"), "run_id", "src_ord"
        )
        master.publish(seed.withColumn("outcome", lit("inserted")), stamp)
    fetched = parse_metadata_records(inputs.read("api_responses"))
    updates = metadata.get_latest_per_isbn(fetched, "received_at", "response_id", "pos")
    return master.publish(metadata.upsert_books(master.read(), updates), stamp)
