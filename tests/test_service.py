"""Test the request queue with stub transports and a dummy token, without network access."""

import io
import json
import urllib.error
from datetime import UTC, datetime, timedelta
from itertools import count
from unittest import mock

from mentionrank.defaults import COUNTS_URL
from mentionrank.operators.replies import request_totals
from mentionrank.plans.service.fetch import (
    fetch_service_replies,
    leaderboard_via_service,
)
from mentionrank.sources.lake import Lake
from mentionrank.sources.schemas import INPUTS
from mentionrank.sources.service import RateLimit, http_transport
from tests.helpers import (
    add_file,
    assert_same_rows,
    run_reference_sql,
    query_duckdb,
    rows_of,
    write_tables,
)

RESPONSE_IDS = count(10**12)


def make_stub_transport(statuses_by_url):
    """Build a stub transport that returns each URL's status codes in order."""
    return lambda url: (statuses_by_url[url].pop(0), '{"data": [{"tweet_count": 7}]}')


def send_due_requests(spark, input_dir, lake_dir, transport, wave_filter="true"):
    """Simulate the external client: send due requests once, record responses, return the URLs."""
    responses = []
    for run_id, url, _ in (
        Lake(spark, lake_dir).due_requests.read().filter(wave_filter).collect()
    ):
        status, body = transport(url)
        request = {"run_id": run_id, "kind": "counts", "request_url": url}
        response = {"status": status, "received_at": datetime.now(UTC), "body": body}
        responses.append({"response_id": next(RESPONSE_IDS), **request, **response})
    add_file(input_dir, "api_responses", responses)
    return [response["request_url"] for response in responses]


def write_count_requests(input_dir, urls):
    messages = [
        {"message_id": i, "run_id": "1", "stage": "book", "request_url": url}
        for i, url in enumerate(urls)
    ]
    return write_tables(input_dir, count_requests=messages + messages[:1])


def test_messages_are_acknowledged_on_terminal_outcome(spark, tmp_path, lake_dir):
    initial_statuses = {
        "ok": [200],
        "flaky": [None, 200],
        "refused": [400],
        "busy": [429, 429],
    }
    input_dir = write_count_requests(tmp_path / "in", [*initial_statuses, "ok"])
    for _ in range(2):
        fetch_service_replies(spark, input_dir, lake_dir, attempts=2)
        send_due_requests(
            spark, input_dir, lake_dir, make_stub_transport(initial_statuses)
        )
    receipts_df = fetch_service_replies(spark, input_dir, lake_dir, attempts=2)
    assert_same_rows(
        receipts_df.select("message_id", "attempts", "outcome", "acknowledged"),
        [
            (0, 1, "answered", True),
            (1, 2, "answered", True),
            (2, 1, "dead_letter", True),
            (3, 2, "retry", False),
            (4, 1, "answered", True),
        ],
    )

    assert send_due_requests(
        spark, input_dir, lake_dir, make_stub_transport({"busy": [200]})
    ) == ["busy"]
    receipts_df = fetch_service_replies(spark, input_dir, lake_dir, attempts=2)
    assert receipts_df.filter("NOT acknowledged").isEmpty()
    totals_df = request_totals(Lake(spark, lake_dir).fetched_replies.read())
    assert dict(rows_of(totals_df, "request_url", "total_count")) == {
        "ok": 7,
        "flaky": 7,
        "busy": 7,
    }


def test_recorded_responses_determine_queue_state(spark, tmp_path, lake_dir):
    input_dir = write_count_requests(
        tmp_path / "in", ["ok", "refused", "busy", "new", "unsent"]
    )
    statuses = [
        ("ok", 429),
        ("ok", 200),
        ("refused", 400),
        ("busy", 429),
        ("never queued", 200),
    ]
    responses = [
        {"response_id": i, "run_id": "1", "request_url": url, "status": status}
        for i, (url, status) in enumerate(statuses)
    ]
    add_file(input_dir, "api_responses", responses)
    rate_limit = RateLimit(per_second=2, wave=timedelta(seconds=1))
    for _ in range(2):
        receipts_df = fetch_service_replies(
            spark, input_dir, lake_dir, limit=rate_limit
        )
    acknowledged = [("ok", 2, True, None), ("refused", 1, True, None)]
    pending = [("busy", 1, False, 0), ("new", 0, False, 0), ("unsent", 0, False, 1)]
    assert_same_rows(
        receipts_df["request_url", "attempts", "acknowledged", "wave"],
        acknowledged + pending,
    )
    assert Lake(spark, lake_dir).fetched_replies.read().count() == 4


def test_restart_preserves_completed_request_batches(spark, tmp_path, lake_dir):
    urls = [f"u{i}" for i in range(30)]
    sent_counts = []
    input_dir = write_count_requests(tmp_path / "in", urls)
    rate_limit = RateLimit(per_second=10, wave=timedelta(seconds=1))
    for _ in range(4):
        fetch_service_replies(spark, input_dir, lake_dir, limit=rate_limit)
        sent_counts.append(
            len(
                send_due_requests(
                    spark, input_dir, lake_dir, lambda url: (200, url), "wave = 0"
                )
            )
        )
    responses_df = Lake(spark, lake_dir).fetched_replies.read()
    assert_same_rows(responses_df.select("body"), [(url,) for url in urls])
    assert sent_counts == [10, 10, 10, 0]


def test_batch_layer_end_to_end_via_service(spark, tiny_dir, tmp_path, lake_dir):
    tables = [table for table in INPUTS if table != "snapshot_files"]
    rows_by_table = {
        table: query_duckdb(tiny_dir, f"FROM {table}").to_pylist() for table in tables
    }
    input_dir = write_tables(tmp_path / "in", **rows_by_table)
    week = {"start": "2024-01-22T00:00:00Z", "end": "2024-01-29T00:00:00Z"}
    counts = dict(
        rows_of(
            run_reference_sql("weekly_mention_counts", input_dir),
            "query",
            "total_count",
        )
    )

    def reference_transport(url):
        total = sum(counts[key] for key in url.partition("=")[2].split("%20OR%20"))
        return 200, json.dumps({"data": [{**week, "tweet_count": total}]})

    # Pack requests time out once and succeed on retry; the per-book requests then succeed.
    for transport in (
        lambda url: (None, None),
        reference_transport,
        reference_transport,
    ):
        assert leaderboard_via_service(spark, input_dir, lake_dir, "1").isEmpty()
        assert Lake(spark, lake_dir).latest_board.current() is None
        assert send_due_requests(spark, input_dir, lake_dir, transport)
    for _ in range(2):
        leaderboard_df = leaderboard_via_service(spark, input_dir, lake_dir, "1")
        assert_same_rows(
            leaderboard_df, run_reference_sql("crawl_to_leaderboard", input_dir)
        )
        assert Lake(spark, lake_dir).due_requests.read().isEmpty()


def test_http_transport():
    send = http_transport("made-up-token")
    with mock.patch("urllib.request.urlopen") as urlopen:
        urlopen.return_value.__enter__.return_value = mock.Mock(
            status=200, read=lambda: b"{}"
        )
        assert send(COUNTS_URL + "(brontë%20jane)") == (200, "{}")
        (request,) = urlopen.call_args.args
        assert request.full_url == COUNTS_URL + "(bront%C3%AB%20jane)"
        assert request.get_header("Authorization") == "Bearer made-up-token"

        assert send("https://elsewhere.example/?query=x") == (421, None)
        assert urlopen.call_count == 1

        urlopen.side_effect = urllib.error.HTTPError(
            "u", 429, "", {}, io.BytesIO(b"slow down")
        )
        assert send(COUNTS_URL) == (429, "slow down")
        urlopen.side_effect = TimeoutError()
        assert send(COUNTS_URL) == (None, None)
