"""Streaming jobs must produce the same tables regardless of batching, stops and restarts."""

import shutil
import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import desc, lit

from mentionrank.defaults import COUNTS_URL
from mentionrank.definitions import has_definition
from mentionrank.jobs import JOBS
from mentionrank.sources.datasets import SnapshotTable
from mentionrank.sources.lake import Lake
from mentionrank.streaming.runner import TriggerConfig, StreamRun
from mentionrank.streaming.tables import UpsertTable
from mentionrank.streaming.zone import SpeedLayer
from tests.awkward import make_edge_case_tables
from tests.helpers import (
    add_file,
    assert_same_rows,
    run_reference_sql,
    final_plan,
    query_duckdb,
    rows_of,
    new_isolated_session,
    utc,
    write_tables,
)

# The tables that each job reads as streams.
STREAMING_INPUTS = {
    "live_leaderboard": ["posts"],
    "stream_ingest_posts": ["posts"],
    "stream_hourly_mentions": ["posts"],
    "stream_mention_deltas": ["posts"],
    "stream_rolling_top_books": ["posts"],
    "stream_classified_mentions": ["posts"],
    "stream_count_upserts": ["book_counts"],
    "stream_count_responses": ["api_responses"],
    "stream_request_answers": ["count_requests", "api_responses"],
}
OWL_COUNT_RECORD = {
    "request_url": COUNTS_URL + "(owl)",
    "run_id": "1",
    "end_date": utc("2024-01-01"),
}


@pytest.fixture
def session(spark):
    return new_isolated_session(spark, {"spark.sql.shuffle.partitions": "2"})


def make_owl_post(post_id, timestamp):
    return {
        "post_id": post_id,
        "text": "owl",
        "created_at": utc(timestamp),
        "received_at": utc(timestamp),
    }


def fail_after_each_write():
    """Make each micro-batch fail after writing its output but before the checkpoint commit."""
    original_start = StreamRun.start

    def start_with_failure(run, name, stream_df, on_batch, mode="append"):
        def write_then_fail(batch_df, batch_id):
            on_batch(batch_df, batch_id)
            raise OSError("made-up failure")

        original_start(run, name, stream_df, write_then_fail, mode)

    return mock.patch.object(StreamRun, "start", start_with_failure)


def assert_recovers_from_failures(
    session, job_name, input_path, lake_dir, restart_session=None
):
    tables = make_edge_case_tables(seed=2)
    job = JOBS[job_name]
    streaming_tables = {
        table: tables.pop(table) for table in STREAMING_INPUTS[job_name]
    }
    input_dir = write_tables(input_path, **tables)

    def write_input_chunk(chunk_index):
        for table, rows in streaming_tables.items():
            add_file(input_path, table, rows[chunk_index::3])

    write_input_chunk(0)
    job(session, input_dir, lake_dir)
    write_input_chunk(1)
    with fail_after_each_write(), pytest.raises(
        StreamingQueryException, match="made-up"
    ):
        job(session, input_dir, lake_dir)
    write_input_chunk(2)
    result_df = job(restart_session or session, input_dir, lake_dir)
    if has_definition(job_name):
        assert_same_rows(result_df, run_reference_sql(job_name, input_dir))
    else:
        # Compare with an uninterrupted run on a lake that contains only the same model.
        shutil.copytree(f"{lake_dir}/main", f"{lake_dir}-unbroken/main")
        assert_same_rows(result_df, job(session, input_dir, f"{lake_dir}-unbroken"))


def test_mention_updates_two_state_rows_for_seven_windows(session, tmp_path):
    original_start, rows_updated = StreamRun.start, {}

    def start_and_capture_metrics(run, *args):
        original_start(run, *args)
        for operator in run._queries[-1].lastProgress.stateOperators:
            rows_updated[operator.operatorName] = operator.numRowsUpdated

    input_dir = write_tables(
        tmp_path, book_counts=[OWL_COUNT_RECORD], posts=[make_owl_post(1, "2024-01-02")]
    )
    with mock.patch.object(StreamRun, "start", start_and_capture_metrics):
        ranks_df = JOBS["stream_rolling_top_books"](session, input_dir)
    assert_same_rows(
        ranks_df, [(utc(f"2024-01-0{day}"), "(owl)", 1, 1) for day in range(3, 10)]
    )
    assert rows_updated["stateStoreSave"] == 2


def test_rolling_windows_handle_day_boundaries_and_invalid_posts(session, tmp_path):
    timestamps = [
        f"2024-01-{day:02}T{time_of_day}"
        for day in range(1, 16)
        for time_of_day in ("00", "23:59:59.999999")
    ]
    timestamps += [
        "1969-12-24T12",
        "1969-12-31T23:59:59.999999",
        "1970-01-01",
        "2024-03-10T06",
    ]
    posts = [make_owl_post(post_id, ts) for post_id, ts in enumerate(timestamps)]
    posts += [
        {**posts[0], "post_id": -1, "text": None},
        {**posts[0], "post_id": -2, "text": ""},
    ]
    posts += [{**posts[0], "post_id": -3, "created_at": None}]
    input_dir = write_tables(tmp_path, book_counts=[OWL_COUNT_RECORD], posts=posts * 2)
    job_name = "stream_rolling_top_books"
    assert_same_rows(
        JOBS[job_name](session, input_dir), run_reference_sql(job_name, input_dir)
    )


def test_rolling_windows_drop_only_posts_older_than_watermark(
    session, tmp_path, lake_dir
):
    input_dir = write_tables(tmp_path / "in", book_counts=[OWL_COUNT_RECORD])
    trigger = TriggerConfig(lateness="4 days")
    for posts in ([(1, "01"), (2, "20")], [(3, "15"), (4, "18"), (2, "20")]):
        add_file(
            input_dir,
            "posts",
            [make_owl_post(post_id, f"2024-01-{day}") for post_id, day in posts],
        )
        ranks_df = JOBS["stream_rolling_top_books"](
            session, input_dir, lake_dir, trigger
        )
    counts = {
        window_end.day: count
        for window_end, count in rows_of(ranks_df, "window_end", "mentions")
    }
    assert counts == Counter(
        day + offset for day in (1, 18, 20) for offset in range(1, 8)
    )


def test_ingestion_rejects_lateness_threshold(session, empty_dir):
    with pytest.raises(ValueError, match="however late"):
        JOBS["stream_ingest_posts"](
            session, empty_dir, pace=TriggerConfig(lateness="1 day")
        )


def test_new_leaderboard_starts_from_fresh_state(session, tiny_dir, tmp_path, lake_dir):
    tables = ("posts", "raw_books", "first_editions", "blocked_authors", "book_counts")
    rows_by_table = {
        table: query_duckdb(tiny_dir, f"FROM {table}").to_pylist() for table in tables
    }
    counts = rows_by_table.pop("book_counts")
    last_week_counts = [record for record in counts if record["run_id"] < "20240129"]
    input_dir = write_tables(
        tmp_path / "in", book_counts=last_week_counts, **rows_by_table
    )
    JOBS["live_leaderboard"](session, input_dir, lake_dir)
    add_file(input_dir, "book_counts", counts)
    JOBS["weekly_leaderboard"](session, input_dir, lake_dir)
    live_df = JOBS["live_leaderboard"](session, input_dir, lake_dir)
    assert_same_rows(live_df, run_reference_sql("live_leaderboard", tiny_dir))


def test_stream_handles_empty_leaderboard(session, tmp_path):
    input_dir = write_tables(tmp_path, posts=[make_owl_post(1, "2024-01-02")])
    assert JOBS["live_leaderboard"](session, input_dir).isEmpty()


@pytest.mark.parametrize(
    ("lateness", "counts"), [(None, [2, 1, 1]), ("4 days", [1, 1, 1])]
)
def test_late_posts_are_dropped_only_when_lateness_is_set(
    session, tmp_path, lake_dir, lateness, counts
):
    input_dir = write_tables(tmp_path / "in", book_counts=[OWL_COUNT_RECORD])
    for posts in ([(1, "01"), (2, "20")], [(3, "01"), (4, "18"), (2, "20")]):
        add_file(
            input_dir,
            "posts",
            [make_owl_post(post_id, f"2024-01-{day}") for post_id, day in posts],
        )
        hourly_df = JOBS["stream_hourly_mentions"](
            session, input_dir, lake_dir, TriggerConfig(lateness=lateness)
        )
    assert [
        count for _, count in sorted(rows_of(hourly_df, "start_date", "post_count"))
    ] == counts


def test_job_with_trigger_interval_runs_until_stopped(session, tmp_path, lake_dir):
    input_dir = write_tables(tmp_path / "in", book_counts=[OWL_COUNT_RECORD])
    trigger = TriggerConfig(interval="100 milliseconds", files_per_batch=1)
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            JOBS["stream_mention_deltas"], session, input_dir, lake_dir, trigger
        )
        while not session.streams.active and not future.done():
            time.sleep(0.1)
        (query,) = session.streams.active
        try:
            for post_id in (1, 2, 1):
                add_file(input_dir, "posts", [make_owl_post(post_id, "2024-01-02")])
            query.processAllAvailable()
        finally:
            query.stop()
    assert rows_of(future.result(), "query", "delta") == [("(owl)", 2)]


def test_valid_posts_are_partitioned_by_creation_date(session, tmp_path, lake_dir):
    late_post = {**make_owl_post(1, "2024-01-02"), "received_at": utc("2024-01-09")}
    input_dir = write_tables(
        tmp_path / "in",
        posts=[late_post, {**make_owl_post(2, "2024-01-03"), "text": " "}],
    )
    JOBS["stream_ingest_posts"](session, input_dir, lake_dir)
    speed_layer = SpeedLayer(Lake(session, lake_dir))
    assert [
        partition.name for partition in Path(speed_layer.posts.path).glob("post_day=*")
    ] == ["post_day=2024-01-02"]
    assert rows_of(speed_layer.rejected_posts.read_all(), "post_id", "verdict") == [
        (2, "no_text")
    ]


@pytest.mark.parametrize(
    ("days", "is_shuffled", "most_files"), [(1, False, 2), (20, True, 21)]
)
def test_posts_are_repartitioned_only_to_avoid_small_files(
    session, tmp_path, lake_dir, days, is_shuffled, most_files
):
    original_write_runs = SnapshotTable.write_runs
    plans = []

    def capture_plan_and_write(table, df, *args, **kwargs):
        plans.append(final_plan(df))
        original_write_runs(table, df, *args, **kwargs)

    posts = [
        make_owl_post(post_id, f"2024-01-{post_id % days + 1:02}")
        for post_id in range(10_000)
    ]
    invalid_fields = [{"text": None}, {"text": ""}, {"created_at": None}]
    posts += [
        {**posts[0], "post_id": -i, **overrides}
        for i, overrides in enumerate(invalid_fields, 1)
    ]
    input_dir = write_tables(tmp_path / "in", posts=posts)
    add_file(input_dir, "posts", posts)
    with mock.patch.object(SnapshotTable, "write_runs", capture_plan_and_write):
        ingested_df = JOBS["stream_ingest_posts"](session, input_dir, lake_dir)
    assert_same_rows(ingested_df, run_reference_sql("stream_ingest_posts", input_dir))
    assert ["rangepartitioning" in plan for plan in plans] == [is_shuffled]
    parquet_files = Path(SpeedLayer(Lake(session, lake_dir)).posts.path).rglob(
        "*.parquet"
    )
    assert 2 <= len(list(parquet_files)) <= most_files


def test_failed_count_responses_are_routed_exactly_once(session, awkward_dir, lake_dir):
    with fail_after_each_write(), pytest.raises(
        StreamingQueryException, match="made-up"
    ):
        JOBS["stream_count_responses"](session, awkward_dir, lake_dir)
    JOBS["stream_count_responses"](session, awkward_dir, lake_dir)
    speed_layer = SpeedLayer(Lake(session, lake_dir))
    base_sql = "SELECT response_id FROM api_responses WHERE kind = 'counts' AND coalesce(status, 0) "
    for table, status_filter in (
        (speed_layer.retries, "= 429"),
        (speed_layer.dead_letters, "NOT IN (200, 429)"),
    ):
        stored_df = table.read_all().select("response_id")
        assert_same_rows(stored_df, query_duckdb(awkward_dir, base_sql + status_filter))


@pytest.mark.parametrize("first", ["count_requests", "api_responses"])
def test_requests_and_responses_match_in_either_arrival_order(
    session, tmp_path, lake_dir, first
):
    tables = make_edge_case_tables(seed=3)
    input_dir = write_tables(tmp_path / "in")
    for table in sorted(
        STREAMING_INPUTS["stream_request_answers"], key=lambda name: name != first
    ):
        add_file(input_dir, table, tables[table])
        states_df = JOBS["stream_request_answers"](session, input_dir, lake_dir)
    assert_same_rows(states_df, run_reference_sql("stream_request_answers", input_dir))


def test_compaction_preserves_upserts(spark, tmp_path):
    schema = {"key": "bigint", "value": "bigint"}
    table = UpsertTable(spark, str(tmp_path), schema, ["key"], [desc("value")])
    table.batches_between_checks = 2
    for batch_id in (0, 1, 1, 2, 3, 4):
        batch_df = spark.range(batch_id, batch_id + 2).toDF("key")
        table.upsert(
            batch_df.withColumn("value", lit(batch_id % 3).cast("long")), batch_id
        )
    assert_same_rows(table.read(), [(0, 0), (1, 1), (2, 2), (3, 2), (4, 1), (5, 1)])
    assert len(list(tmp_path.glob("base/*"))) > 1
