"""Check that each estimate is within its stated error bound of the exact result."""

from bisect import bisect_left, bisect_right
import os
from collections import Counter, defaultdict
from datetime import timedelta
from math import sqrt

import pytest
from pyspark.sql.functions import col, expr, format_string

from mentionrank.defaults import SHOP_URL
from mentionrank.operators.discovery import estimate_isbns, isbn_sketches
from mentionrank.operators.estimates import find_heavy_hitters
from mentionrank.operators.mentions import index_keys
from mentionrank.plans.discovery.reports import approx_distinct_isbns
from mentionrank.plans.reception import estimates
from tests.helpers import (
    add_file,
    assert_same_rows,
    run_reference_sql,
    rows_of,
    write_tables,
)


@pytest.fixture(params=["small_dir", "awkward_dir"])
def input_dir(request):
    return request.getfixturevalue(request.param)


def mentions(input_dir, *columns):
    return rows_of(run_reference_sql("counted_mentions", input_dir), *columns)


def test_distinct_isbns(spark, input_dir):
    captures = [
        row for row in rows_of(run_reference_sql("crawl_captures", input_dir)) if row[1]
    ]
    estimated = rows_of(approx_distinct_isbns(spark, input_dir))
    assert {row[0] for row in estimated} == {crawl for crawl, _ in captures}
    for crawl, per_crawl, cumulative in estimated:
        assert per_crawl == pytest.approx(
            len({i for c, i in captures if c == crawl}), rel=0.05, abs=2
        )
        assert cumulative == pytest.approx(
            len({i for c, i in captures if c <= crawl}), rel=0.05, abs=2
        )


def test_isbn_estimates_above_sketch_capacity_ignore_duplicates(spark):
    url = format_string(SHOP_URL + "s/dp/%010d/", col("id") % 150_000)
    index_df = spark.range(0, 200_000, 1, 1).select(
        url.alias("url"), expr("string(id div 100000)").alias("crawl")
    )
    baseline = sorted(rows_of(estimate_isbns(isbn_sketches(index_df))))
    assert [*baseline[0][1:], *baseline[1][1:]] == pytest.approx(
        [1e5, 1e5, 1e5, 1.5e5], rel=0.05
    )
    assert_same_rows(
        estimate_isbns(isbn_sketches(index_df.union(index_df).repartition(5))), baseline
    )


def test_incremental_isbn_estimates_read_only_new_files(spark, tmp_path, lake_dir):
    def make_capture(crawl, isbn):
        return {"crawl": crawl, "url": f"{SHOP_URL}s/dp/{isbn:010d}/"}

    source_dir = write_tables(tmp_path / "in", crawl_index=[make_capture("A", 1)])
    approx_distinct_isbns(spark, source_dir, lake_dir)
    add_file(source_dir, "crawl_index", [make_capture("A", 2), make_capture("B", 3)])
    # Corrupt the first file so that rereading it would fail, but preserve its size and mtime.
    first_file = tmp_path / "in/crawl_index.parquet/part-0.parquet"
    original_stat = first_file.stat()
    first_file.write_bytes(bytes(original_stat.st_size))
    os.utime(first_file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    for _ in range(2):
        assert_same_rows(
            approx_distinct_isbns(spark, source_dir, lake_dir),
            [("A", 2, 2), ("B", 1, 3)],
        )
    first_file.unlink()
    assert_same_rows(
        approx_distinct_isbns(spark, source_dir, lake_dir), [("A", 1, 1), ("B", 1, 2)]
    )


def test_book_reach(spark, input_dir):
    authors = defaultdict(list)
    for key, created_at, author in mentions(
        input_dir, "query", "created_at", "author_id"
    ):
        if created_at and author is not None:
            authors[key, created_at.date() - timedelta(created_at.weekday())].append(
                author
            )
    estimated = rows_of(estimates.approx_book_reach(spark, input_dir))
    assert {row[:2]: row[2] for row in estimated} == {
        k: len(v) for k, v in authors.items()
    }
    for key, week, _, account_count in estimated:
        assert account_count == pytest.approx(
            len(set(authors[key, week])), rel=0.05, abs=1
        )


def assert_heavy_hitters(result_df, exact_counts):
    reported = dict(rows_of(result_df))
    total = exact_counts.total()
    assert {
        key for key in exact_counts if exact_counts[key] >= 0.002 * total
    } <= reported.keys()
    for key, estimate in reported.items():
        assert exact_counts[key] >= 0.001 * total >= abs(estimate - exact_counts[key])


def test_top_books(spark, input_dir):
    exact_counts = Counter(key for (key,) in mentions(input_dir, "query"))
    assert_heavy_hitters(estimates.approx_top_books(spark, input_dir), exact_counts)


def test_top_books_when_key_cardinality_exceeds_sketch_capacity(spark):
    book_expr = "if(id % 2 = 0, id, -bigint(sqrt(id * 7919 % 200000)))"
    posts_df = spark.range(200_000).selectExpr(
        "id AS post_id", f"'k' || abs({book_expr} + 1000) AS text"
    )
    exact_counts = Counter(text for (text,) in rows_of(posts_df, "text"))
    index = index_keys(posts_df.select(col("text").alias("query")).distinct())
    assert_heavy_hitters(find_heavy_hitters(posts_df, index), exact_counts)


def test_count_quantiles(spark, input_dir):
    counts_by_run = defaultdict(list)
    for run, count in rows_of(
        run_reference_sql("run_readings", input_dir), "run_id", "total_count"
    ):
        if count is not None:
            counts_by_run[run].append(count)
    estimated = rows_of(estimates.approx_count_quantiles(spark, input_dir))
    assert {row[:2] for row in estimated} == {
        (run, p) for run in counts_by_run for p in (50, 90, 99)
    }
    for run, percentile, book_count, estimate in estimated:
        counts = sorted(counts_by_run[run])
        tolerance = 0.002 * book_count + 1
        min_rank = bisect_left(counts, estimate) + 1
        max_rank = bisect_right(counts, estimate)
        assert book_count == len(counts) and min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= book_count * percentile / 100
            <= max_rank + tolerance
        )


def test_sampled_estimates(spark, input_dir):
    exact_counts = Counter(key for (key,) in mentions(input_dir, "query"))
    estimated = estimates.sampled_mention_estimates(spark, input_dir).toArrow()
    assert_same_rows(
        estimated.select(["query"]), run_reference_sql("counted_keys", input_dir)
    )
    for key, sample_count, estimate in rows_of(estimated):
        assert estimate == 10 * sample_count and sample_count <= exact_counts[key]
        assert abs(estimate - exact_counts[key]) <= 18 * sqrt(exact_counts[key]) + 50
    assert sum(row[2] for row in rows_of(estimated)) == pytest.approx(
        exact_counts.total(), rel=0.5
    )
    assert_same_rows(estimates.sampled_mention_estimates(spark, input_dir), estimated)
