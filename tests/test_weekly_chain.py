"""Integration tests for the chained weekly jobs across multiple weeks. All books are synthetic."""

import json

import pytest

from mentionrank.defaults import COUNTS_URL, SHOP_URL, CatalogSettings
from mentionrank.jobs import JOBS
from mentionrank.sources.lake import Lake
from tests.helpers import (
    add_file,
    assert_same_rows,
    failing_writes_to,
    rows_of,
    utc,
    write_tables,
)

OWL = "(ann%20der%20lee%20owl%20signed)"
FOX = "(bo%20fox%20li)"
EARLIER_WEEK = utc("2024-01-15")


def crawl(crawl_id, fetch_date, isbn, shop_url=SHOP_URL):
    return {
        "crawl_manifests": [
            {"fetched_at": utc(fetch_date), "body": json.dumps([{"id": crawl_id}])}
        ],
        "crawl_index": [{"crawl": crawl_id, "url": f"{shop_url}slug/dp/{isbn:010d}/"}],
    }


def write_input_tables(base_dir, shop_url=SHOP_URL):
    """Write inputs where the first crawl finds the owl book (two mentions this week, one earlier)."""
    common_fields = {"run_id": "1", "pages": 9, "date_published": "1999"}
    books = [
        {
            "src_ord": i,
            "isbn": f"{i:010d}",
            "title": title,
            "authors": [author],
            **common_fields,
        }
        for i, (title, author) in enumerate(
            [("Der Owl [signed]", "Ann Lee"), ("Fox", "Bo Li")]
        )
    ]
    posts = [
        {
            "post_id": day,
            "text": "Der Owl, signed by Ann Lee",
            "created_at": utc(f"2024-01-{day}"),
        }
        for day in (10, 22, 28)
    ]
    pack_request = {
        "message_id": 1,
        "run_id": "1",
        "stage": "pack",
        "request_url": COUNTS_URL + OWL,
    }
    first_crawl = crawl("A", "2024-01-01", 0, shop_url)
    return write_tables(
        base_dir / "in",
        raw_books=books,
        posts=posts,
        count_requests=[pack_request],
        **first_crawl,
    )


@pytest.mark.parametrize(
    ("name", "column"),
    [("two_stage_counts", "total_count"), ("crawl_to_leaderboard", "mentions")],
)
def test_reusing_run_id_for_another_week_recomputes_counts(
    spark, tmp_path, name, column
):
    job_args = (spark, write_input_tables(tmp_path), f"{tmp_path}/lake", "1")
    assert rows_of(JOBS[name](*job_args), column) == [(2,)]
    assert rows_of(JOBS[name](*job_args, EARLIER_WEEK), column) == [(1,)]


def test_chain_applies_settings_and_reruns_only_changed_stages(
    spark, tmp_path, lake_dir
):
    shop_url = "https://books.example/"
    endpoint = "https://counts.example/?v=2&q="
    settings = CatalogSettings(
        shop_url, endpoint, stop_words=["der"], bracket_patterns=[r"\[.*?\]"]
    )
    input_dir = write_input_tables(tmp_path, shop_url)
    lake = Lake(spark, lake_dir)

    def run_chain(**kwargs):
        job = JOBS["chain_weekly_jobs"]
        leaderboard_df = job(
            spark, input_dir, lake_dir, "1", settings=settings, **kwargs
        )
        return rows_of(
            leaderboard_df, "query", "mentions", "origin", "pack_no", "pack_count"
        )

    query_key = "(ann%20lee%20owl)"
    assert run_chain() == [(query_key, 2, "new", 0, 2)]
    assert rows_of(lake.book_requests.read(), "request_url") == [
        (endpoint + query_key,)
    ]
    with failing_writes_to(lake.tracked_books):
        with failing_writes_to(lake.latest_board), pytest.raises(OSError):
            run_chain(week_end=EARLIER_WEEK)
        assert rows_of(lake.latest_board.read(), "mentions") == [(2,)]
        with failing_writes_to(lake.latest_book_counts):
            assert run_chain(week_end=EARLIER_WEEK) == [(query_key, 1, "new", 0, 1)]


def test_book_missing_from_later_crawl_stays_tracked_and_ranked(
    spark, tmp_path, lake_dir
):
    input_dir = write_input_tables(tmp_path)
    assert rows_of(JOBS["extend_catalog"](spark, input_dir, lake_dir), "query") == [
        (OWL,)
    ]
    for table, rows in crawl("B", "2024-01-08", 1).items():
        add_file(input_dir, table, rows)
    (tmp_path / "in/crawl_index.parquet/part-0.parquet").unlink()

    for as_of in (None, utc("2024-01-02")):
        books_df = JOBS["extend_catalog"](spark, input_dir, lake_dir, as_of)
        assert_same_rows(
            books_df["query", "crawl", "pack_no"], [(OWL, "A", 0), (FOX, "B", 0)]
        )
    JOBS["count_queued_packs"](spark, input_dir, lake_dir)
    leaderboard_df = JOBS["rank_stored_counts"](spark, input_dir, lake_dir)
    assert_same_rows(
        leaderboard_df["rank", "query", "mentions"], [(1, OWL, 2), (2, FOX, 0)]
    )


def test_page_and_live_counts_use_published_snapshot(spark, tmp_path, lake_dir):
    input_dir = write_input_tables(tmp_path)
    published_at = utc("2024-03-10T06:00:00.5")
    count_record = {
        "request_url": COUNTS_URL + FOX,
        "run_id": "1",
        "end_date": utc("2024-01-29"),
    }
    add_file(input_dir, "book_counts", [{**count_record, "total_count": 10}])
    JOBS["weekly_leaderboard"](spark, input_dir, lake_dir, "1", published_at)
    add_file(
        input_dir,
        "book_counts",
        [{**count_record, "run_id": "2", "end_date": published_at}],
    )
    (tmp_path / "in/raw_books.parquet/part-0.parquet").unlink()

    page_df = JOBS["serve_published_page"](spark, input_dir, lake_dir)
    caption = "2 books tracked, March 3, 2024 06:00:00 — March 10, 2024 06:00:00"
    assert rows_of(page_df, "text", "published_at") == [(caption, published_at)]

    def make_response(response_id, day, status, tweet_count):
        url = f"{COUNTS_URL}{FOX}&start_time=2024-01-{day}T00%3A00%3A00Z"
        body = json.dumps({"data": [{"tweet_count": tweet_count}] * 2})
        return {
            "response_id": response_id,
            "request_url": url,
            "status": status,
            "body": body,
        }

    responses = [(1, 29, 200, 7), (2, 29, 200, 5), (3, 29, 500, 99), (4, 22, 200, 99)]
    add_file(
        input_dir, "resume_responses", [make_response(*fields) for fields in responses]
    )
    live_df = JOBS["live_counts_from_replies"](spark, input_dir, lake_dir)
    assert rows_of(live_df, "mentions", "response_id") == [(15, 2)]
    assert rows_of(
        Lake(spark, lake_dir).live_board.read(), "batch_mentions", "delta"
    ) == [(10, 5)]
