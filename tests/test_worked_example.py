"""End-to-end tests from raw metadata to dashboard, using 17 records with hand-computed results."""

import pytest

from mentionrank.defaults import COUNTS_URL
from mentionrank.operators.dashboard import author_totals, year_band_totals
from mentionrank.plans.catalog.jobs import validate_book_records
from mentionrank.plans.dashboard.figures import merge_live_counts, reporting_period
from mentionrank.plans.leaderboard.jobs import weekly_leaderboard
from tests.helpers import assert_same_rows, rows_of, utc, write_tables

# Title, authors, publication date, expected key tokens, expected verdict, and weekly mention count.
BOOKS = [
    ("The Waves", ["Virginia Woolf"], "1978-06-01", "virginia waves woolf", "kept", 50),
    (
        "The Waves: A Novel",
        ["Woolf, Virginia"],
        "2000",
        "virginia waves woolf",
        "duplicate_key",
        0,
    ),
    (
        "Jane Eyre (Deluxe)",
        ["Brontë, Charlotte"],
        "2006",
        "brontë charlotte eyre jane",
        "kept",
        40,
    ),
    (
        "Jane Eyre",
        ["Charlotte Bronte"],
        "1999",
        "bronte charlotte eyre jane",
        "kept",
        30,
    ),
    ("Jane Eyre", ["C. Brontë"], "2010", "brontë c eyre jane", "kept", 20),
    ("The Lorax", ["Dr. Seuss"], "1971", "dr lorax seuss", "kept", 10),
    ("The Lorax", ["Dr Seuss"], "1971", "lorax seuss", "too_few_words", 999),
    (
        "Best of Home",
        ["Best of Home"],
        "2015",
        "best best home home of of",
        "doubled_phrase",
        0,
    ),
    ("Poe", ["Edgar Allan Poe"], "1990", "allan edgar poe poe", "author_only", 0),
    ("Rowling", ["J.K. Rowling"], "c199", "j k rowling rowling", "kept", 60),
    (
        "Omens",
        ["Gaiman, N", "Pratchett, T"],
        "1990",
        "gaiman n omens pratchett t",
        "kept",
        10,
    ),
    ("1984", ["George Orwell"], "2003", "1984 george orwell", "kept", 70),
    ("It", ["Stephen King"], "1986", "it king stephen", "kept", 900),
    (
        "Born to Run",
        ["Bruce Springsteen"],
        "2016",
        "born bruce run springsteen to",
        "kept",
        800,
    ),
    ("No Author Here", None, "2001", None, "no_authors", 0),
    ("No Date Here", ["Ann Lee"], None, "ann date here lee no", "no_date", 0),
    ("Blank Author Here", [" "], "2001", "author blank here", "no_authors", 0),
]
WATERMARK = utc("2024-01-29T10:15:30.250")


def key(words):
    return words and f"({words.replace(' ', '%20')})"


@pytest.fixture(scope="module")
def input_dir(tmp_path_factory):
    period = {"start_date": utc("2024-01-22"), "end_date": WATERMARK, "run_id": "1"}
    # Synthetic posts: just before the watermark, exactly at it (duplicated), and a near miss.
    posts = [
        (1, "The Lorax by Dr. Seuss", utc("2024-01-29T10:15:30.249")),
        (2, "WOOLF, Virginia: waves, waves!", WATERMARK),
        (2, "WOOLF, Virginia: waves, waves!", WATERMARK),
        (3, "virginia woolf microwaves", utc("2024-01-30")),
        (4, "Omens (N. Gaiman, T. Pratchett)", utc("2024-01-30")),
    ]
    return write_tables(
        tmp_path_factory.mktemp("example"),
        raw_books=[
            dict(
                src_ord=i,
                run_id="1",
                title=title,
                authors=authors,
                date_published=date,
                pages=9,
            )
            for i, (title, authors, date, *_) in enumerate(BOOKS)
        ],
        book_counts=[
            {"request_url": COUNTS_URL + key(words), "total_count": count, **period}
            for *_, words, _, count in BOOKS
            if count
        ],
        first_editions=[
            {"title": "The Waves", "author": "Virginia Woolf", "year": 1931},
            {"title": "Jane Eyre", "author": "Charlotte Brontë", "year": 1847},
        ],
        blocked_authors=[{"pattern": "Springsteen"}],
        posts=[
            dict(post_id=i, text=text, created_at=ts, received_at=ts)
            for i, text, ts in posts
        ],
        snapshot_files=[
            {"path": "a", "modified_at": utc("2024-01-09T03:04:05.9"), "body": ""}
        ],
    )


def test_query_keys_and_validation_results(spark, input_dir):
    expected = [
        (i, key(words), verdict) for i, (*_, words, verdict, _) in enumerate(BOOKS)
    ]
    assert_same_rows(validate_book_records(spark, input_dir), expected)


def test_leaderboard_and_year_band_totals(spark, input_dir):
    leaderboard_df = weekly_leaderboard(spark, input_dir)
    # Jane Eyre keeps its edition year: the "(Deluxe)" title suffix prevents a first_editions match.
    assert sorted(rows_of(leaderboard_df.drop("query"))) == [
        (1, "1984", "George Orwell", 1949, 70),
        (2, "The Waves", "Virginia Woolf", 1931, 50),
        (3, "Jane Eyre", "Charlotte Brontë", 2006, 40),
        (4, "The Lorax", "Dr. Seuss", 1971, 10),
        (5, "Omens", "N Pratchett Gaiman", 1990, 10),
    ]
    assert dict(
        rows_of(year_band_totals(leaderboard_df, 2024), "band", "mentions")
    ) == {
        "-10000 - 1900": 0,
        "1900 - 1925": 0,
        "1925 - 1950": 120,
        "1950 - 1975": 10,
        "1975 - 2000": 10,
        "2000 - 2024": 40,
    }


def test_live_counts_start_exactly_at_the_watermark(spark, input_dir):
    updated_df = merge_live_counts(spark, input_dir).filter("is_updated")
    note_suffix = "since 2024-01-29T10:15:30.250Z."
    assert sorted(rows_of(updated_df, "rank", "batch_rank", "mentions", "note")) == [
        (2, 2, 51, f"1 mentions of The Waves by Virginia Woolf {note_suffix}"),
        (4, 5, 11, f"1 mentions of Omens by N Pratchett Gaiman {note_suffix}"),
    ]


def test_reporting_period_caption(spark, input_dir):
    assert rows_of(reporting_period(spark, input_dir), "run_stamp", "caption") == [
        (
            "20240109030405",
            "10 books tracked, January 2, 2024 03:04:05 — January 9, 2024 03:04:05",
        )
    ]


@pytest.mark.parametrize(
    ("authors", "sizes"), [(1, [1]), (29, [29]), (47, [16, 16, 15])]
)
def test_author_totals_pagination(spark, authors, sizes):
    leaderboard_df = spark.range(authors).selectExpr(
        "string(id) AS author", "id AS mentions"
    )
    pages = [
        page
        for _, page in sorted(rows_of(author_totals(leaderboard_df), "rank", "page"))
    ]
    assert pages == [page for page, size in enumerate(sizes, 1) for _ in range(size)]
