"""Evaluate models on held-out data."""

import logging
import random
from collections import Counter, defaultdict
from math import isfinite, log1p

import pytest
from pyspark.ml.clustering import LDA, LDAModel
from pyspark.ml.linalg import Vectors
from pyspark.sql.functions import expr

from mentionrank.models.forecast import backtest
from mentionrank.models.likelihood import log_likelihood
from mentionrank.models.recommender import recommend
from mentionrank.models.topics import compute_topic_distributions
from mentionrank.plans.learning import jobs
from mentionrank.sources.inputs import Inputs
from mentionrank.sources.lake import Lake
from mentionrank.streaming.mentions import stream_classified_mentions
from tests.helpers import (
    assert_same_rows,
    run_reference_sql,
    query_duckdb,
    rows_of,
    utc,
    write_tables,
)


def test_classifier_holdout_metrics_and_streaming_counts(
    spark, small_dir, lake_dir, caplog
):
    caplog.set_level(logging.INFO, "mentionrank")
    scored = rows_of(jobs.classify_book_posts(spark, small_dir, lake_dir))
    assert len(scored) == len(
        query_duckdb(small_dir, "SELECT DISTINCT post_id FROM posts")
    )
    assert all(
        0 <= score <= 1 and is_book == (score >= 0.5) for *_, score, is_book in scored
    )

    labels = dict(rows_of(query_duckdb(small_dir, "FROM post_labels")))
    for post_id, split, *_ in scored:
        assert split == (
            "unlabelled"
            if post_id not in labels
            else "train" if post_id % 5 else "held_out"
        )
    held_out = [
        (score, labels[post_id])
        for post_id, split, score, _ in scored
        if split == "held_out"
    ]
    accuracy = sum((score >= 0.5) == label for score, label in held_out) / len(held_out)
    auc_comparisons = [
        pos > neg
        for pos, is_book in held_out
        if is_book
        for neg, label in held_out
        if not label
    ]
    assert accuracy >= 0.8 and sum(auc_comparisons) / len(auc_comparisons) >= 0.88
    (metrics,) = rows_of(Lake(spark, lake_dir).book_talk.read())
    assert metrics == pytest.approx(
        (len(held_out), accuracy, sum(auc_comparisons) / len(auc_comparisons)),
        abs=0.005,
    )
    assert "accuracy" in caplog.text

    book_post_ids = {post_id for post_id, *_, is_book in scored if is_book}
    mentions = rows_of(
        run_reference_sql("counted_mentions", small_dir), "query", "post_id"
    )
    book_post_counts = Counter(
        key for key, post_id in mentions if post_id in book_post_ids
    )
    assert_same_rows(
        stream_classified_mentions(spark, small_dir, lake_dir),
        [
            (key, count, book_post_counts[key])
            for key, count in Counter(key for key, _ in mentions).items()
        ],
    )


def test_held_out_labels_do_not_leak_into_training(spark, tiny_dir, tmp_path):
    flipped_labels_sql = (
        "SELECT post_id, is_book <> (post_id % 5 = 0) AS is_book FROM post_labels"
    )
    flipped_dir = write_tables(
        tmp_path,
        posts=query_duckdb(tiny_dir, "FROM posts").to_pylist(),
        post_labels=query_duckdb(tiny_dir, flipped_labels_sql).to_pylist(),
    )
    scores_before, scores_after = (
        dict(rows_of(jobs.classify_book_posts(spark, input_dir), "post_id", "score"))
        for input_dir in (tiny_dir, flipped_dir)
    )
    assert scores_after == pytest.approx(scores_before)


def test_forecast_beats_naive_baseline(spark, small_dir):
    rows = rows_of(jobs.forecast_book_counts(spark, small_dir).dropna(subset="actual"))
    naive_error = sum(abs(log1p(last) - log1p(actual)) for _, last, actual, _ in rows)
    model_error = sum(
        abs(log1p(forecast) - log1p(actual)) for *_, actual, forecast in rows
    )
    assert len(rows) >= 400 and model_error <= 0.95 * naive_error


def test_forecast_uses_only_earlier_runs(spark, awkward_dir):
    columns = ("run_id", "request_url", "total_count")
    readings = rows_of(run_reference_sql("run_readings", awkward_dir), *columns)
    latest_run = max(run for run, *_ in readings)
    valid_readings = sorted(
        row for row in readings if row[2] is not None and row[2] >= 0
    )
    previous_counts = {
        url: count for run, url, count in valid_readings if run < latest_run
    }
    actual_counts = {
        url: count for run, url, count in valid_readings if run == latest_run
    }

    counts_df = Inputs(spark, awkward_dir).read("book_counts")
    rows = rows_of(backtest(counts_df))
    assert {row[0]: row[1:3] for row in rows} == {
        u: (previous_counts[u], actual_counts.get(u)) for u in previous_counts
    }
    assert all(isfinite(row[3]) and row[3] >= 0 for row in rows)
    modified_df = counts_df.withColumn(
        "total_count", expr(f"if(run_id = '{latest_run}', 999, total_count)")
    )
    forecasts = dict(rows_of(backtest(modified_df), "request_url", "forecast"))
    assert forecasts == pytest.approx({row[0]: row[3] for row in rows})


def validate_recommendations(rows, interactions, exclude_top_n):
    """Validate recommendations and yield (account, recommended, unseen books by popularity)."""
    seen = defaultdict(set)
    recommendations = defaultdict(dict)
    for account, key in interactions:
        seen[account].add(key)
    for account, rank, key in rows:
        recommendations[account][rank] = key
    popularity = Counter(key for _, key in interactions)
    candidates = sorted(popularity, key=lambda key: (-popularity[key], key))[
        exclude_top_n:
    ]
    assert recommendations.keys() <= seen.keys() and len(rows) == sum(
        map(len, recommendations.values())
    )
    for account, books in seen.items():
        unseen = [key for key in candidates if key not in books]
        recommended = recommendations[account]
        assert sorted(recommended) == list(range(1, min(10, len(unseen)) + 1))
        assert len(set(recommended.values()).intersection(unseen)) == len(recommended)
        yield account, recommended.values(), unseen


def test_recommendations_beat_popularity_baseline_on_later_mentions(spark, medium_dir):
    mentions = run_reference_sql("counted_mentions", medium_dir)
    valid_rows = [
        row
        for row in rows_of(mentions, "author_id", "query", "created_at")
        if None not in row
    ]
    train_pairs = {
        (account, key)
        for account, key, created_at in valid_rows
        if created_at < utc("2024-01-22")
    }
    test_pairs = {
        (account, key)
        for account, key, created_at in valid_rows
        if created_at >= utc("2024-01-22")
    }

    hits = baseline_hits = 0
    rows = rows_of(jobs.recommend_books(spark, medium_dir))
    for account, recommended, unseen in validate_recommendations(
        rows, train_pairs, 100
    ):
        hits += any((account, key) in test_pairs for key in recommended)
        baseline_hits += any((account, key) in test_pairs for key in unseen[:10])
    assert hits >= 2 * baseline_hits > 0


def test_recommendations_for_accounts_with_few_unseen_books(large):
    interactions = {(0, f"k{i}") for i in range(50)} | {(1, f"k{i}") for i in range(46)}
    interactions |= {(account, f"k{account % 7}") for account in range(2, 30)}
    df = large.createDataFrame(sorted(interactions), "author_id long, query string")
    rows = rows_of(recommend(df, best_known=5))
    counts = {
        account: len(recommended)
        for account, recommended, _ in validate_recommendations(rows, interactions, 5)
    }
    assert (counts[0], counts[1], counts[2]) == (0, 4, 10)


def test_recommendations_match_preferences_in_large_catalog(spark):
    rng = random.Random(0)
    interactions = {
        (n, f"{n % 3}-{rng.randrange(900)}") for n in range(900) for _ in range(30)
    }
    df = spark.createDataFrame(sorted(interactions), "author_id long, query string")
    rows = rows_of(recommend(df), "author_id", "query")
    assert len({key for _, key in interactions}) > 2048 and len(rows) == 9000
    assert sum(
        key.startswith(f"{account % 3}-") for account, key in rows
    ) >= 0.95 * len(rows)


def test_topic_model_recovers_synthetic_topics_and_covers_all_mentioned_books(
    spark, tmp_path
):
    # Synthetic posts: each of 40 books samples words from one topic, plus shared filler words.
    rng = random.Random(0)
    topic_words = [
        [f"{topic}{i}" for i in range(6)]
        for topic in ("crime", "space", "food", "love")
    ]
    filler = [f"filler{i}" for i in range(10)]
    texts = [
        " ".join(
            [
                f"Title{i} by Ann Lee",
                *rng.sample(topic_words[i % 4], 2),
                *rng.sample(filler, 3),
            ]
        )
        for i in [*range(40)] * 15 + [0] * 300
    ]
    # The other books appear only in one long list, or always co-occur with a shorter title.
    titles = [*(f"Title{i}" for i in range(2100)), "Title1 Again"]
    texts += ["Ann Lee " + " ".join(f"Title{i} remark{i}" for i in range(40, 2100))]
    texts += ["Title1 Again by Ann Lee"] * 3
    input_dir = write_tables(
        tmp_path,
        posts=[
            {"post_id": i, "text": text} for i, text in enumerate([*texts, None, ""])
        ],
        raw_books=[
            dict(
                src_ord=i,
                title=title,
                authors=["Ann Lee"],
                pages=1,
                date_published="2000",
            )
            for i, title in enumerate([*titles, "Never Mentioned"])
        ],
    )
    result = jobs.reception_topics(spark, input_dir).toArrow()
    distributions = defaultdict(list)
    for key, share, words in rows_of(result, "query", "share", "top_words"):
        distributions[key].append((share, sorted(words.split())))
    assert [
        sum(share for share, _ in dist) for dist in distributions.values()
    ] == pytest.approx([1] * 2101)
    assert sum(result["posts"].to_pylist()) == pytest.approx(len(texts))
    for book in range(40):
        dist = distributions[f"(ann%20lee%20title{book})"]
        assert (
            sum(share for share, words in dist if words == topic_words[book % 4]) > 0.6
        )


def test_log_likelihood_matches_spark_ml(spark):
    rng = random.Random(0)
    term_weights = [
        {n % 3 * 20 + word: rng.uniform(0.01, 9) for word in rng.sample(range(20), 8)}
        for n in range(200)
    ]
    features_df = spark.createDataFrame(
        [(Vectors.sparse(60, weights),) for weights in [*term_weights, {}]],
        ["features"],
    )
    model = LDA(
        k=3,
        maxIter=3,
        subsamplingRate=1.0,
        learningOffset=0.1,
        topicConcentration=0.02,
        optimizeDocConcentration=False,
        seed=0,
    ).fit(features_df)
    assert log_likelihood(model, features_df) == pytest.approx(
        model.logLikelihood(features_df), rel=1e-6
    )


def test_topic_model_selection_avoids_full_vocabulary_scan_per_conversation(
    spark, monkeypatch
):
    def fail_if_called(*_):
        raise AssertionError("this costs conversations times vocabulary")

    monkeypatch.setattr(LDAModel, "logLikelihood", fail_if_called)
    monkeypatch.setattr(LDAModel, "logPerplexity", fail_if_called)
    books_df = spark.range(20).selectExpr(
        "id AS conversation", "'k' || id AS query", "1D AS posts"
    )
    words_df = spark.range(60).selectExpr(
        "id DIV 3 AS conversation", "'w' || id % 6 AS word", "5L AS uses"
    )
    dominant_topics_df = compute_topic_distributions(
        books_df, words_df, topics=2, starts=2
    ).filter("share > 0.5")
    top_words = {
        key: sorted(words.split()[:3])
        for key, words in rows_of(dominant_topics_df, "query", "top_words")
    }
    assert top_words == {
        f"k{n}": [f"w{n % 2 * 3 + i}" for i in range(3)] for n in range(20)
    }
