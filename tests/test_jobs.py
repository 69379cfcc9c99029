"""Tests for batch job outputs in the lake, including after reruns and partial failures."""

from pathlib import Path

import pytest

from mentionrank.jobs import JOBS
from mentionrank.plans.counting.mentions import LATEST_COUNTS_TABLE
from mentionrank.plans.discovery.jobs import PRODUCT_PAGES_TABLE
from mentionrank.plans.leaderboard.jobs import LATEST_FACTS_TABLE
from mentionrank.sources.lake import Lake
from tests.helpers import (
    add_file,
    assert_same_rows,
    run_reference_sql,
    failing_writes_to,
    query_duckdb,
    rows_of,
    write_tables,
)


@pytest.fixture
def lake(spark, lake_dir):
    return Lake(spark, lake_dir)


@pytest.fixture
def run(spark, tiny_dir, lake_dir):
    return lambda name, *options: JOBS[name](spark, tiny_dir, lake_dir, *options)


def test_discovery_overwrites_table_and_export(spark, run, lake):
    first_result = run("discover_isbns", "1").toArrow()
    pages = spark.table(PRODUCT_PAGES_TABLE).toArrow()
    warc_columns = ["warc_filename", "warc_record_offset", "warc_record_length"]
    assert pages.column_names == ["url", *warc_columns]
    assert_same_rows(run("discover_isbns", "1"), first_result)
    assert_same_rows(spark.table(PRODUCT_PAGES_TABLE), pages)
    assert lake.isbns.read_all().count() == len(first_result)


def test_catalog_job_is_idempotent_and_clears_stale_counts(run, lake, tiny_dir):
    run("two_stage_counts", "0")
    with failing_writes_to(lake.pack_requests), pytest.raises(OSError):
        run("catalog_job", "1")
    books = run("catalog_job", "1").toArrow()
    assert_same_rows(books, run_reference_sql("catalog_job", tiny_dir))
    assert lake.tracked_books.read_all().count() == len(books)
    assert_same_rows(
        lake.metadata.read("1"), run_reference_sql("enrich_isbns", tiny_dir)
    )
    queued_count = sum(
        count for (count,) in rows_of(lake.pack_requests.read(), "books")
    )
    assert queued_count == len(books["pack_no"].drop_null())
    assert (
        lake.latest_book_counts.read().isEmpty()
        and lake.latest_pack_counts.read().isEmpty()
    )


def test_catalog_job_without_a_crawl_uses_stored_metadata(spark, tiny_dir, tmp_path):
    tables = ("crawl_index", "raw_books", "snapshot_files")
    rows_by_table = {
        table: query_duckdb(tiny_dir, f"FROM {table}").to_pylist() for table in tables
    }
    books_df = JOBS["catalog_job"](spark, write_tables(tmp_path, **rows_by_table))
    assert set(rows_of(books_df, "origin")) == {("stored",)}


def test_catalog_runs_are_merged_exactly_once_in_any_order(
    spark, lake, tiny_dir, tmp_path
):
    records = query_duckdb(tiny_dir, "FROM raw_books").to_pylist()
    min_run_id = min(record["run_id"] for record in records)
    input_dir = write_tables(
        tmp_path / "in", raw_books=[r for r in records if r["run_id"] > min_run_id]
    )
    merge_job = JOBS["merge_catalog_runs"]
    merge_job(spark, input_dir, lake.root)
    add_file(input_dir, "raw_books", [r for r in records if r["run_id"] == min_run_id])
    with failing_writes_to(lake.cumulative_catalog), pytest.raises(OSError):
        merge_job(spark, input_dir, lake.root)
    for _ in range(2):
        merged_df = merge_job(spark, input_dir, lake.root)
        assert_same_rows(merged_df, run_reference_sql("merge_catalog_runs", tiny_dir))
    assert lake.run_catalogs.read_all().count() == sum(
        runs for (runs,) in rows_of(merged_df, "runs")
    )


def test_master_upsert_is_atomic_and_idempotent(run, lake):
    first_result = run("upsert_book_metadata", "1").toArrow()
    with failing_writes_to(lake.master), pytest.raises(OSError):
        run("upsert_book_metadata", "2")
    assert_same_rows(lake.master.read(), first_result)
    rerun_df = run("upsert_book_metadata", "2")
    assert_same_rows(rerun_df.drop("outcome"), first_result.drop_columns("outcome"))
    assert set(rows_of(rerun_df, "outcome")) == {("unchanged",)}


def test_rejected_records_are_quarantined_with_source_columns(run, lake):
    rejected_df = run("validate_book_records").filter("verdict != 'kept'")
    quarantine_df = lake.rejected_books.read()
    assert_same_rows(quarantine_df.select(rejected_df.columns), rejected_df)
    assert {"title", "authors", "synopsis"} <= set(quarantine_df.columns)


def test_unreadable_files_are_reported(spark, lake, tmp_path, caplog):
    # Synthetic files; the second is truncated.
    bodies = {
        "good": '{"title": {"0": "T"}}',
        "cut": '{"title": {"0": "T"}',
        "bare": "{}",
    }
    files = [{"path": path, "body": body} for path, body in bodies.items()]
    input_dir = write_tables(tmp_path / "in", snapshot_files=files)
    assert rows_of(
        JOBS["read_frame_snapshots"](spark, input_dir, lake.root), "path"
    ) == [("good",)]
    assert rows_of(lake.unreadable_files.read()) == [("cut",)] and "cut" in caplog.text


def test_two_stage_counts_resumes_between_stages(run, lake, tiny_dir):
    with failing_writes_to(lake.latest_book_counts), pytest.raises(OSError):
        run("two_stage_counts", "1")
    with failing_writes_to(lake.mention_sets):
        run("two_stage_counts", "1")
    expected = run_reference_sql("two_stage_counts", tiny_dir)
    assert_same_rows(lake.latest_book_counts.read(), expected)
    assert_same_rows(
        lake.book_requests.read().select("request_url"), expected.select([1])
    )


def test_books_in_top_packs_are_queued_once(run, lake):
    top_packs = rows_of(run("select_top_packs", "1", 3), "run_id", "request_url")
    keys = {
        (run_id, key)
        for run_id, url in top_packs
        for key in url.split("=")[1].split("%20OR%20")
    }
    assert_same_rows(lake.book_requests.read().select("run_id", "query"), list(keys))


def test_retries_and_dead_letters_are_written_to_separate_tables(
    spark, small_dir, lake
):
    retry_plan_df = JOBS["retry_requests"](spark, small_dir, lake.root)
    assert set(rows_of(lake.retries.read(), "action")) == {("retry",)}
    assert_same_rows(lake.retries.read().union(lake.dead_letters.read()), retry_plan_df)


def test_full_responses_are_partitioned_by_route(spark, small_dir, lake):
    JOBS["route_responses"](spark, small_dir, lake.root)
    errors_df = spark.read.parquet(
        f"{lake.routed_replies.require().folder}/route=error"
    )
    errors_sql = "SELECT status, body FROM api_responses WHERE coalesce(status, 0) NOT IN (200, 429)"
    assert_same_rows(
        errors_df.select("status", "body"), query_duckdb(small_dir, errors_sql)
    )


def test_leaderboard_job_warns_and_publishes_without_duplicates(
    spark, run, lake, tiny_dir, caplog
):
    with failing_writes_to(lake.latest_board), pytest.raises(OSError):
        run("weekly_leaderboard", "1")
    assert "requests are unanswered" in caplog.text
    run("weekly_leaderboard", "1")
    leaderboard = run("weekly_leaderboard", "2").toArrow()

    facts = rows_of(run_reference_sql("join_counts_to_books", tiny_dir))
    assert_same_rows(lake.latest_facts.read(), facts)
    assert_same_rows(spark.table(LATEST_FACTS_TABLE), facts)
    assert_same_rows(
        lake.facts.read_all(),
        [(*fact, run_stamp) for fact in facts for run_stamp in "12"],
    )
    assert_same_rows(
        lake.latest_board.read().select(leaderboard.column_names), leaderboard
    )
    assert lake.boards.read_all().count() == 2 * len(leaderboard)
    assert_same_rows(
        lake.served_catalog.read(), run_reference_sql("build_catalog", tiny_dir)
    )
    counts_df = spark.sql(f"SELECT * FROM {LATEST_COUNTS_TABLE}")
    assert_same_rows(counts_df, run_reference_sql("publish_latest_counts", tiny_dir))


def test_dashboard_ignores_partially_published_week(
    spark, run, lake, tiny_dir, empty_dir
):
    run("weekly_leaderboard", "1")
    with failing_writes_to(lake.latest_board), pytest.raises(OSError):
        JOBS["weekly_leaderboard"](spark, empty_dir, lake.root, "2")
    run("dashboard_refresh")
    assert_same_rows(
        lake.panels.read(), run_reference_sql("dashboard_refresh", tiny_dir)
    )


def test_batch_layer_resumes_from_failed_stage(spark, run, lake, tiny_dir, empty_dir):
    with failing_writes_to(lake.book_counts), pytest.raises(OSError):
        run("crawl_to_leaderboard", "1")
    with failing_writes_to(lake.metadata), failing_writes_to(lake.catalog):
        run("crawl_to_leaderboard", "1")
    with failing_writes_to(lake.boards), pytest.raises(OSError):
        JOBS["crawl_to_leaderboard"](spark, empty_dir, lake.root, "2")
    expected = run_reference_sql("crawl_to_leaderboard", tiny_dir)
    assert_same_rows(lake.latest_board.read().select(expected.column_names), expected)


def test_dashboard_serves_leaderboard_computed_from_posts(run):
    leaderboard_df = run("crawl_to_leaderboard", "1")
    books_df = run("dashboard_refresh").filter("panel = 'books'")
    assert_same_rows(books_df.select("label"), leaderboard_df.select("query"))


def test_single_run_backfill_overwrites_only_its_partition(run, lake):
    def list_files():
        return set(Path(lake.backfilled_boards.path).rglob("*.parquet"))

    leaderboards = run("backfill_leaderboards").toArrow()
    files_before = list_files()
    run("backfill_leaderboards", "20240108000000")
    assert {file.parent.name for file in files_before ^ list_files()} == {
        "run_stamp=20240108000000"
    }
    stored_df = lake.backfilled_boards.read_all().withColumnRenamed(
        "run_stamp", "run_id"
    )
    assert_same_rows(stored_df.select(leaderboards.column_names), leaderboards)


def test_upsert_board_state_is_idempotent(run, tiny_dir):
    for _ in range(2):
        assert_same_rows(
            run("upsert_board_state"), run_reference_sql("upsert_board_state", tiny_dir)
        )
