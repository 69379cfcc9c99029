import random
from pathlib import Path
from urllib.parse import urlparse

import pytest

from mentionrank.defaults import WEEK_END
from mentionrank.operators.containment import BROADCAST_BYTES, HOT_ANCHOR_THRESHOLD
from mentionrank.operators.exclusions import flag_blocked_authors
from mentionrank.operators.mentions import (
    find_mentions,
    index_keys,
    match_posts,
    filter_posts_by_week,
)
from mentionrank.plans import views
from mentionrank.sources.inputs import Inputs
from tests import brute_force
from tests.helpers import assert_same_rows, final_plan, rows_of, new_isolated_session


@pytest.mark.parametrize("crowded", [False, True])
@pytest.mark.parametrize("broadcast", [True, False])
def test_every_join_strategy_matches_brute_force(spark, broadcast, crowded):
    session = new_isolated_session(
        spark,
        {
            BROADCAST_BYTES: str(broadcast << 30),
            HOT_ANCHOR_THRESHOLD: "8" if crowded else "1000",
        },
    )
    rng = random.Random(0)
    words = [f"w{'x' * (i % 3)}{i}" for i in range(14)]
    keys = {
        "%20".join(rng.choices(words, k=rng.choice([1, 2, 3, 4, 30])))
        for _ in range(300)
    }
    keys |= {"", "()", "(Hot%20HOT)"}
    texts = [
        " ".join(rng.choices(words, k=rng.choice([1, 3, 5, 40]))) for _ in range(400)
    ]
    texts += ["so hot"] * 600 + [None, "", "?!"]
    posts_df = session.createDataFrame(
        [*enumerate(texts)] * 2, "post_id long, text string"
    )

    index = index_keys(
        session.createDataFrame([(key,) for key in keys], "query string")
    )
    assert (index.fits_broadcast, index.crowded is not None) == (broadcast, crowded)
    assert_same_rows(index.keys, [(key,) for key in keys])
    key_tokens = {key: brute_force.key_words(key) for key in keys}
    post_tokens = [set(brute_force.words(text)) for text in texts]
    expected = [
        (i, k)
        for i, tokens in enumerate(post_tokens)
        for k in keys
        if set() < key_tokens[k] <= tokens
    ]
    assert_same_rows(match_posts(posts_df, index).drop("text"), expected * 2)
    assert_same_rows(find_mentions(posts_df, index), expected)


def test_finds_mention_at_end_of_very_long_post(spark):
    text = " ".join(f"w{i}" for i in range(200_000)) + " Waves, Woolf"
    posts_df = spark.createDataFrame([(1, text)], "post_id long, text string")
    index = index_keys(
        spark.createDataFrame([("(w0%20waves%20woolf)",)], "query string")
    )
    assert find_mentions(posts_df, index).count() == 1


def test_very_long_key_is_indexed_and_matched_in_full(large):
    words = [f"w{i}" for i in range(30_000)]
    keys = ["%20".join(words), *(f"commonplace%20w{i}" for i in range(20))]
    index = index_keys(large.createDataFrame([(key,) for key in keys], "query string"))
    texts = [(1, " ".join(words)), (2, " ".join(words[:7] + words[8:]))]
    mentions_df = find_mentions(
        large.createDataFrame(texts, "post_id long, text string"), index
    )
    assert index.crowded is not None and rows_of(mentions_df) == [(1, keys[0])]


def test_posts_are_pruned_tokenized_once_and_never_shuffled(spark, tiny_dir):
    inputs = Inputs(
        new_isolated_session(spark, {"spark.sql.maxMetadataStringLength": "999"}),
        tiny_dir,
    )
    matches_df = match_posts(
        filter_posts_by_week(inputs.read("posts"), WEEK_END),
        views.build_catalog_index(inputs),
    )
    plan = final_plan(matches_df.select("post_id", "query"))
    assert "ReadSchema: struct<post_id:bigint,text:string,created_at:timestamp>" in plan
    assert "GreaterThanOrEqual(created_at" in plan
    assert plan.count("lower(text") == 1
    assert "ShuffleQueryStage" not in plan


def test_large_index_shuffles_only_posts_with_candidate_matches(large):
    def max_shuffle_records(plan) -> int:
        if plan.nodeName().endswith("QueryStage"):
            return max_shuffle_records(plan.plan())
        metric = plan.metrics().get("shuffleRecordsWritten")
        children = [plan.children().apply(n) for n in range(plan.children().size())]
        node_records = metric.get().value() if metric.isDefined() else 0
        return max([node_records, *map(max_shuffle_records, children)])

    posts_df = large.range(20_000).selectExpr(
        "id AS post_id", "'the author' || id AS text"
    )
    keys_df = large.range(100).selectExpr("'(author' || id || '%20the)' AS query")
    matches_df = match_posts(posts_df, index_keys(keys_df))
    assert len(matches_df.collect()) == 100
    adaptive_plan = matches_df._jdf.queryExecution().executedPlan()
    assert 100 <= max_shuffle_records(adaptive_plan.executedPlan()) < 400


def test_large_index_does_not_shuffle_or_checkpoint_words_absent_from_keys(large):
    def sum_shuffle_bytes(plan) -> int:
        if plan.nodeName().endswith("QueryStage"):
            return sum_shuffle_bytes(plan.plan())
        metric = plan.metrics().get("shuffleBytesWritten")
        children = [plan.children().apply(n) for n in range(plan.children().size())]
        node_bytes = metric.get().value() if metric.isDefined() else 0
        return node_bytes + sum(map(sum_shuffle_bytes, children))

    # Each synthetic post contains one book mention and 40 noise words.
    noise_expr = "array_join(transform(sequence(1, 40), n -> hex(hash(id, n))), ' ')"
    text_expr = (
        f"'author' || id % 500 || ' title' || id % 500 || ' ' || {noise_expr} AS text"
    )
    posts_df = large.range(10_000).selectExpr("id AS post_id", text_expr)
    keys_df = large.range(500).selectExpr(
        "'(author' || id || '%20title' || id || ')' AS query"
    )
    index = index_keys(keys_df)
    checkpoint_dir = Path(urlparse(large.sparkContext.getCheckpointDir()).path)
    dirs_before = set(checkpoint_dir.iterdir())

    matches_df = match_posts(posts_df, index).select("post_id", "query")
    expected = [(i, f"(author{i % 500}%20title{i % 500})") for i in range(10_000)]
    assert sorted(matches_df.collect()) == expected
    new_files = [
        file
        for subdir in set(checkpoint_dir.iterdir()) - dirs_before
        for file in subdir.iterdir()
    ]
    shuffle_bytes = sum_shuffle_bytes(
        matches_df._jdf.queryExecution().executedPlan().executedPlan()
    )
    assert (
        0
        < shuffle_bytes + sum(file.stat().st_size for file in new_files)
        < 80 * len(expected)
    )


@pytest.mark.parametrize("most_inline", [0, 100])
@pytest.mark.parametrize(
    ("patterns", "blocked"),
    [
        ([". QV", "A+ (Press)"], ["X QV", "A+ (Press) Ltd"]),
        (["é\\E", "Longer Name"], ["é\\E", "Longer Name"]),
        (["..........."], ["A+ (Press) Ltd", "Longer Name", "longer Name"]),
        ([], []),
    ],
)
def test_blocked_authors(spark, patterns, blocked, most_inline):
    names = ["X QV", " QV", "\n QV", "A+ (Press) Ltd", "AA Press"]
    names += ["é\\E", "Longer Name", "longer Name"]
    books_df = spark.createDataFrame([(name,) for name in names], "author string")
    blocklist_df = spark.createDataFrame(
        [(pattern,) for pattern in patterns], "pattern string"
    )
    flags = dict(rows_of(flag_blocked_authors(books_df, blocklist_df, most_inline)))
    assert flags == {name: name in blocked for name in names}
