"""Test reports and streams with a custom shop, service and language, using synthetic data."""

import pytest

from mentionrank.defaults import CatalogSettings
from mentionrank.jobs import JOBS
from tests.helpers import rows_of, utc, write_tables

SETTINGS = CatalogSettings(
    shop="https://books.example/",
    endpoint="https://counts.example/?q=",
    stop_words=["der"],
    bracket_patterns=[r"\[.*?\]"],
)
SEARCH_KEY = "(ann%20lee%20owl)"
REQUEST_URL = SETTINGS.endpoint + SEARCH_KEY


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Write one book with a reported count of 10, one post before its watermark and two after it.

    With the default settings, the book has a different search key and neither URL is recognised.
    """
    book = {"title": "Der Owl [signed]", "authors": ["Ann Lee"], "isbn": "0000000001"}
    return write_tables(
        tmp_path_factory.mktemp("other-shop"),
        raw_books=[
            {**book, "src_ord": 0, "run_id": "1", "pages": 9, "date_published": "1999"}
        ],
        crawl_index=[{"crawl": "A", "url": f"{SETTINGS.shop}slug/dp/0000000001/"}],
        count_requests=[
            {
                "message_id": 1,
                "run_id": "1",
                "stage": "book",
                "request_url": REQUEST_URL,
            }
        ],
        book_counts=[
            {
                "request_url": REQUEST_URL,
                "run_id": "1",
                "end_date": utc("2024-01-29"),
                "total_count": 10,
            }
        ],
        posts=[
            {
                "post_id": i,
                "text": "Owl by Ann Lee",
                "created_at": utc(f"2024-01-{day}"),
            }
            for i, day in enumerate((28, 29, 30))
        ],
    )


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("normalize_search_text", {"query": SEARCH_KEY}),
        ("validate_book_records", {"query": SEARCH_KEY, "verdict": "kept"}),
        ("discovery_funnel", {"isbns": 1, "mentioned": 1}),
        ("plan_count_requests", {"request_url": REQUEST_URL}),
        ("weekly_mention_counts", {"request_url": REQUEST_URL, "total_count": 1}),
        ("backfill_leaderboards", {"query": SEARCH_KEY, "mentions": 10}),
        ("reception_by_decade", {"mentions": 10}),
        ("mentions_by_author", {"mentions": 12}),
        ("stream_mention_deltas", {"query": SEARCH_KEY, "delta": 2}),
        ("live_leaderboard", {"query": SEARCH_KEY, "mentions": 12}),
    ],
)
def test_job_uses_custom_settings(spark, folder, name, expected):
    result_df = JOBS[name](spark, folder, settings=SETTINGS)
    assert rows_of(result_df, *expected) == [tuple(expected.values())]


def test_churn_counts_only_configured_shop(spark, folder):
    assert rows_of(JOBS["crawl_isbn_churn"](spark, folder, SETTINGS.shop), "isbns") == [
        (1,)
    ]
    assert rows_of(JOBS["crawl_isbn_churn"](spark, folder), "isbns") == [(0,)]


def test_count_is_not_reported_as_untracked_with_matching_settings(spark, folder):
    assert JOBS["untracked_counts"](spark, folder, SETTINGS).isEmpty()
    default_text_settings = CatalogSettings(endpoint=SETTINGS.endpoint)
    assert rows_of(
        JOBS["untracked_counts"](spark, folder, default_text_settings), "query"
    ) == [(SEARCH_KEY,)]
