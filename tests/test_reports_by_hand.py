"""Test reports against hand-computed results on synthetic rows with ties, nulls and boundaries."""

from itertools import count
from unittest import mock

import pytest

from mentionrank.defaults import COUNTS_URL, SHOP_URL
from mentionrank.jobs import JOBS
from tests.helpers import assert_same_rows, rows_of, utc, write_tables

IDS = count()


@pytest.fixture
def report(spark, tmp_path):
    def run_report(job_name, options=None, **tables):
        return JOBS[job_name](
            spark, write_tables(tmp_path, **tables), **(options or {})
        )

    return run_report


def key(title, author="Ann Lee"):
    return "(" + "%20".join(sorted(f"{title} {author}".lower().split())) + ")"


def book(title, author="Ann Lee", isbn=None, **details):
    record = {"src_ord": next(IDS), "run_id": "1", "pages": 1, "date_published": "2000"}
    return (
        record
        | {"title": title, "authors": [author], "isbn": isbn and f"{isbn:010d}"}
        | details
    )


def posts(text, num_posts=1, at="2024-01-25"):
    """Build `num_posts` distinct posts, each included twice to simulate duplicate delivery."""
    created_at = at and utc(at)
    return [
        {"post_id": next(IDS), "text": text, "created_at": created_at}
        for _ in range(num_posts)
    ] * 2


def make_reported_count(query, run, total, start="2024-01-01", end="2024-01-08"):
    period = {"start_date": utc(start), "end_date": utc(end)}
    return {
        "request_url": COUNTS_URL + query,
        "run_id": str(run),
        "total_count": total,
        **period,
    }


def make_count_history(title, *totals):
    return [
        make_reported_count(key(title), run, total)
        for run, total in enumerate(totals, 1)
    ]


def captures(crawl, *isbns):
    urls = [f"{SHOP_URL}s/dp/{isbn:010d}/" if isbn else "x" for isbn in isbns]
    return [{"crawl": crawl, "url": url} for url in urls]


def pack(message_id, *words, run="2"):
    url = COUNTS_URL + "%20OR%20".join(word and f"({word})" for word in words)
    return {
        "message_id": message_id,
        "run_id": run,
        "stage": "pack",
        "request_url": url,
    }


def test_leaderboard_movers(report):
    counts = (
        make_count_history("Owl", 5, 5, 9, 9)
        + make_count_history("Fox", 5, None, 9, 1)
        + make_count_history("Yak", None, 2)
    )
    books = [book("Owl"), book("Fox"), book("Yak")]
    owl_key = key("Owl")
    fox_key = key("Fox")
    yak_key = key("Yak")
    assert_same_rows(
        report("leaderboard_movers", raw_books=books, book_counts=counts * 2),
        [
            ("2", owl_key, 1, 2, "up", 2),
            ("2", yak_key, 2, None, "new", 1),
            ("2", fox_key, None, 1, "dropped", 0),
            ("3", fox_key, 1, None, "returning", 1),
            ("3", owl_key, 2, 1, "down", 3),
            ("3", yak_key, None, 2, "dropped", 0),
            ("4", owl_key, 1, 2, "up", 4),
            ("4", fox_key, 2, 1, "down", 2),
        ],
    )


def test_crawl_isbn_churn(report):
    crawl_index = (
        captures("B", 1, 1, 2, None) + captures("C", None) + captures("a", 2, 3)
    )
    assert_same_rows(
        report("crawl_isbn_churn", crawl_index=crawl_index),
        [("B", 4, 3, 2, 2, 0), ("C", 1, 0, 0, 0, 2), ("a", 2, 2, 2, 1, 0)],
    )


def test_discovery_funnel(report):
    # Edition 2 is incomplete, but its key is in the catalog via edition 1. Edition 4's key is not.
    books = [book("Owl", isbn=1), book("Owl", isbn=1), book("Owl", isbn=2, pages=None)]
    books += [book("Fox", isbn=3), book("Yak", isbn=4, pages=None), book("Elk")]
    post_rows = posts("owl, yak and elk by Ann Lee", at=None)
    crawl_index = captures("A", 1, 1, 2, 3, 4, 5) + captures("B", None)
    funnel_df = report(
        "discovery_funnel", raw_books=books, posts=post_rows, crawl_index=crawl_index
    )
    assert_same_rows(funnel_df, [("A", 5, 4, 3, 2), ("B", 0, 0, 0, 0)])


def test_adaptive_pack_splitting(report):
    packs = [pack(1, "owl", "", "fox", "yak"), pack(2, "fox", "elk"), pack(3)]
    packs += [pack(4, "owl", run="1")]
    post_rows = (
        posts("owl fox", 9)
        + posts("owl", at="2024-01-22")
        + posts("fox", at="2024-01-29")
    )
    assert_same_rows(
        report("adaptive_pack_splitting", count_requests=packs * 2, posts=post_rows),
        [
            (1, 0, 2, 0, 10),
            (1, 0, 1, 1, 10),
            (1, 2, 2, 1, 0),
            (1, 0, 0, 2, 10),
            (1, 1, 1, 2, 9),
            (2, 0, 1, 0, 9),
        ],
    )


def test_two_stage_recall(report):
    # Packs 1 and 2 tie at three posts and share a key; pack 3 has no matching posts.
    packs = [pack(1, "owl", "fox", "ant"), pack(2, "owl", "yak", "elk"), pack(3, "bee")]
    post_rows = (
        posts("owl", 2) + posts("fox") + posts("yak elk") + posts("bee", at=None)
    )
    assert_same_rows(
        report(
            "two_stage_recall",
            {"cut_offs": (1, 10)},
            count_requests=packs,
            posts=post_rows,
        ),
        [(1, 1, 3 + 3, 4, 2, 0.5), (10, 2, 3 + 5, 4, 4, 1.0)],
    )


def test_reconcile_counts(report):
    counts = [
        make_reported_count("(owl)", run, total)
        for run, total in enumerate([3, 5, None])
    ]
    counts += [
        make_reported_count("(owl)", 1, None, "2024-01-05", "2024-01-12"),
        make_reported_count("()", 1, 4),
    ]
    timestamps = [
        "2024-01-01",
        "2024-01-05",
        "2024-01-08",
        "2024-01-11T23:59:59.999999",
        None,
    ]
    post_rows = [
        post for timestamp in timestamps for post in posts("An OWL!", at=timestamp)
    ]
    first_period, second_period = [
        (utc(f"2024-01-{day:02}"), utc(f"2024-01-{day + 7:02}")) for day in (1, 5)
    ]
    assert_same_rows(
        report("reconcile_counts", book_counts=counts, posts=post_rows),
        [
            (COUNTS_URL + "(owl)", *first_period, 5, 2, 3),
            (COUNTS_URL + "(owl)", *second_period, None, 3, None),
            (COUNTS_URL + "()", *first_period, 4, 0, 4),
        ],
    )


def test_reconcile_counts_range_partitions_only_hot_keys(large, tmp_path):
    posts_per_day = {"owl": 400} | {f"fox{n}": 1 for n in range(30)}
    # January (start, end) -> days with posts. Covers overlapping, empty and reversed periods.
    periods = {(1, 8): 2, (5, 12): 2, (2, 5): 0, (5, 5): 0, (8, 1): 0}
    counts = []
    post_rows = posts(None) + posts("") + posts("owl fox0", at=None)
    expected = []
    for word, num_posts in posts_per_day.items():
        post_rows += [
            post
            for day in (1, 5, 8)
            for post in posts(word, num_posts, f"2024-01-0{day}")
        ]
        for period, active_days in periods.items():
            bounds = [f"2024-01-{day:02}" for day in period]
            counts += [
                make_reported_count(word, run, total, *bounds)
                for run, total in enumerate([7, None])
            ]
            expected += [
                (
                    COUNTS_URL + word,
                    *map(utc, bounds),
                    7,
                    active_days * num_posts,
                    7 - active_days * num_posts,
                )
            ]

    input_dir = write_tables(tmp_path, book_counts=counts, posts=post_rows)
    df_class = type(large.range(0))
    repartition_spy = mock.create_autospec(
        df_class.repartitionByRange, side_effect=df_class.repartitionByRange
    )
    with mock.patch.object(df_class, "repartitionByRange", repartition_spy):
        assert_same_rows(JOBS["reconcile_counts"](large, input_dir), expected)
    repartitioned_keys = set(rows_of(repartition_spy.call_args.args[0], "query"))
    assert ("owl",) in repartitioned_keys and len(repartitioned_keys) <= 3


def test_resurfacing_books(report):
    books = [
        *map(book, ("Owl", "Fox", "Yak", "Elk")),
        book("Bee", date_published="2001"),
    ]
    counts = (
        make_count_history("Owl", 3, 3, 4, 10)
        + make_count_history("Fox", 0, None, 50)
        + make_count_history("Yak", 0, 0, 9, 10)
    )
    counts += make_count_history("Elk", 4, 4, 11) + make_count_history("Bee", 0, 0, 99)
    assert_same_rows(
        report("resurfacing_books", raw_books=books, book_counts=counts),
        [
            ("4", key("Owl"), 2000, 10, 3, round(10 / 3, 11)),
            ("4", key("Yak"), 2000, 10, 3, 3.0),
        ],
    )


def test_public_figure_candidates(report):
    authors = {
        "Owl": "Lee, Ann",
        "Fox": "Bo Li",
        "Yak": "Cy Ax",
        "Red Elk": "Mono",
        "Bee": "Di Fo",
    }
    post_rows = posts("ann lee owl", 9) + posts("Lee, Ann: fox", 11)
    post_rows += posts("bo li fox", 10) + posts("bo li", 10)
    post_rows += posts("cy ax", 19) + posts("mono di fo", 20)
    candidates_df = report(
        "public_figure_candidates",
        raw_books=[book(*book_args) for book_args in authors.items()],
        posts=post_rows,
        blocked_authors=[{"pattern": "D. F"}, {"pattern": "ann"}],
    )
    assert_same_rows(
        candidates_df, [("Ann Lee", 20, 9, 0.45, False), ("Di Fo", 20, 0, 0.0, True)]
    )


def test_own_mention_counts(report):
    books = [book("Owl"), book("Owl Again"), book("Fox"), book("Yak")]
    post_rows = posts("owl again, ann lee", 3) + posts("owl and fox, ann lee", 2)
    post_rows += posts("yak, ann lee", at="2024-01-29")
    assert_same_rows(
        report("own_mention_counts", raw_books=books, posts=post_rows),
        [(key("Owl"), 5, 2), (key("Owl Again"), 3, 3), (key("Fox"), 2, 2)],
    )


def test_untracked_counts(report):
    args_by_reason = {
        "too_few_words": ("It", "Mono"),
        "doubled_phrase": ("Big Cat News", "Big Cat News"),
        "author_only": ("Ann", "Ann Bo Lee"),
    }
    books = [
        book("Owl"),
        book("Fox", pages=None),
        *(book(*book_args) for book_args in args_by_reason.values()),
    ]
    args_by_reason |= {"incomplete_metadata": ("Fox",), "unknown_book": ("Yak",)}
    counts = [
        make_reported_count(key(*book_args), 2, None)
        for book_args in args_by_reason.values()
    ]
    counts += [
        make_reported_count(key("Owl"), 2, 5),
        make_reported_count(key("Elk"), 1, 5),
    ]
    assert_same_rows(
        report("untracked_counts", raw_books=books, book_counts=counts),
        [
            (key(*book_args), None, reason)
            for reason, book_args in args_by_reason.items()
        ],
    )
