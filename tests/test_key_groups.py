"""Tests for multi-key operators: packs, related books, connected components and near-duplicates."""

import random
from collections import Counter
from itertools import combinations, permutations
from math import ceil

import pytest

from mentionrank.operators.companions import find_related_books
from mentionrank.operators.components import connected_components
from mentionrank.operators.group_testing import count_posts_per_pack
from mentionrank.operators.similarity import similar_keys
from mentionrank.plans.catalog.editions import near_duplicate_keys
from mentionrank.plans.counting.packs import two_stage_counts
from tests import brute_force
from tests.helpers import (
    assert_same_rows,
    run_reference_sql,
    query_duckdb,
    rows_of,
    new_isolated_session,
)


def make_mention_sets_df(spark, posts):
    set_counts = Counter(tuple(sorted(post)) for post in posts)
    rows = [
        (list(keys), set_id, count)
        for set_id, (keys, count) in enumerate(set_counts.items())
    ]
    return spark.createDataFrame(rows, "queries array<string>, set_id long, posts long")


@pytest.mark.parametrize("widely_packed", [0, 25, 1000])
def test_pack_counts_with_hot_keys(large, widely_packed):
    rng = random.Random(0)
    keys = [f"k{i}" for i in range(40)] + ["hot"] * 20 + ["warm"] * 8
    packs = [rng.choices(keys, k=rng.randrange(7)) for _ in range(150)]
    posts = [set(rng.choices(keys, k=rng.randint(1, 4))) for _ in range(500)]
    urls = [(i, "u?q=" + "%20OR%20".join(pack)) for i, pack in enumerate(packs)]
    requests_df = large.createDataFrame(urls, "message_id long, request_url string")
    assert_same_rows(
        count_posts_per_pack(
            requests_df, make_mention_sets_df(large, posts), widely_packed
        ),
        [
            (i, sum(not post.isdisjoint(pack) for post in posts))
            for i, pack in enumerate(packs)
        ],
    )


@pytest.mark.parametrize("long_list", [2, 5, 1000])
def test_related_books_are_exact_for_any_long_list_threshold(large, long_list):
    rng = random.Random(0)
    keys = ["a", "a%20b", "a%20b%20c", *(f"a%20d{i}" for i in range(9))]
    keys += [f"k{i}" for i in range(60)]
    long_posts = [set(rng.sample(keys, 20)) | set(keys[:12]) for _ in range(3)]
    posts = (
        long_posts
        + long_posts[:1] * 2
        + [set(rng.sample(keys, rng.randint(1, 4))) for _ in range(150)]
    )

    pair_counts = Counter(pair for post in posts for pair in permutations(post, 2))
    expected = []
    for key in keys:
        words = brute_force.key_words(key)
        candidates = [
            o
            for o in keys
            if not (words <= (w := brute_force.key_words(o)) or w <= words)
        ]
        ranked = sorted(
            (-pair_counts[key, other], other)
            for other in candidates
            if pair_counts[key, other] >= 2
        )
        expected += [
            (key, other, -n, rank) for rank, (n, other) in enumerate(ranked[:3], 1)
        ]
    assert_same_rows(
        find_related_books(make_mention_sets_df(large, posts), 3, long_list=long_list),
        expected,
    )


def test_large_mention_sets_avoid_pairwise_expansion(spark):
    keys = [f"k{i:05d}" for i in range(20_000)]
    related_df = find_related_books(
        make_mention_sets_df(spark, [keys, keys[:-50], keys[:99] + keys[-50:]])
    )
    counts = Counter(other for (other,) in rows_of(related_df, "other_query"))
    assert counts.total() == 10 * len(keys) and sorted(counts) == keys[:11]


def test_connected_components_merges_long_chains_across_tasks(spark):
    session = new_isolated_session(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "20"}
    )
    rng = random.Random(0)
    nodes = [f"n{number}" for number in rng.sample(range(1000), 400)]
    chain = nodes[:200]
    star = nodes[200:390]
    ring = nodes[390:]
    edges = [
        *zip(chain, chain[1:]),
        *((node, star[0]) for node in star),
        *zip(ring * 2, ring[1:] + ring),
    ]
    edges_df = session.createDataFrame(
        rng.sample(edges, len(edges)), "a string, b string"
    )
    components = {}
    for node, component in rows_of(connected_components(edges_df)):
        components.setdefault(component, []).append(node)
    assert sorted(map(sorted, components.values())) == sorted(
        map(sorted, (chain, star, ring))
    )


def assert_near_duplicates(result_df, keys):
    ngrams = {key: brute_force.trigrams(key) for key in keys}
    expected = {
        (a, b): similarity
        for a, b in combinations(sorted(keys), 2)
        if (
            similarity := len(ngrams[a] & ngrams[b])
            / max(len(ngrams[a] | ngrams[b]), 1)
        )
        >= 0.7
    }
    rows = rows_of(result_df)
    assert len(rows) == len(set(rows)) >= len(expected) - ceil(0.05 * len(expected)) > 0
    assert all(similarity == pytest.approx(expected[a, b]) for a, b, similarity in rows)


def test_near_duplicates_in_catalog(spark, small_dir):
    keys = [
        key
        for (key,) in rows_of(run_reference_sql("build_catalog", small_dir), "query")
    ]
    assert_near_duplicates(near_duplicate_keys(spark, small_dir), keys)


def test_near_duplicates_with_skewed_buckets_and_edge_case_keys(large):
    keys = [
        f"(collected%20letters%20of%20brontë%20volume%20{number})"
        for number in range(60)
    ]
    keys += ["()", "(a)", "(ab)", "(𝒳𝒳𝒳𝒳)", "(𝒳𝒳𝒳)", "(abcdefghi)", "(abcdefghijkl)"]
    keys_df = large.createDataFrame([(key,) for key in keys], "query string")
    assert_near_duplicates(similar_keys(keys_df, tile_size=7), keys)


def test_keeping_all_packs_finds_every_mentioned_key(spark, tiny_dir):
    week_filter = "created_at >= '2024-01-22' AND created_at < '2024-01-29'"
    posts = query_duckdb(
        tiny_dir, f"SELECT DISTINCT post_id, text FROM posts WHERE {week_filter}"
    )
    texts = posts["text"].to_pylist()
    keys = {
        key for (key,) in rows_of(run_reference_sql("queued_keys", tiny_dir), "query")
    }
    expected = Counter(
        key for key in keys for text in texts if brute_force.mentions(text, key)
    )
    counts_df = two_stage_counts(spark, tiny_dir, keep=1000).filter("total_count > 0")
    assert dict(rows_of(counts_df, "query", "total_count")) == expected
