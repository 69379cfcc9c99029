import random
from itertools import combinations

import numpy as np
import pytest

from mentionrank.llm.jaccard_join import (
    JaccardSettings,
    drop_near_duplicates,
    prune_candidates,
    find_similar_pairs,
    cluster_near_duplicates,
)
from mentionrank.llm.queries import near_duplicate_classes, read_table
from tests.llm.samples import (
    make_df,
    keeps_clashing_columns,
    make_edge_case_documents,
    random_text,
)


def brute_force_pairs(rows):
    words = {doc_id: text.encode().split() for doc_id, text in rows}
    shingles = {
        n: {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))}
        for n, w in words.items()
    }
    pairs = {}
    for a, b in combinations(sorted(shingles), 2):
        intersection = len(shingles[a] & shingles[b])
        if 5 * intersection >= 4 * (
            union := len(shingles[a]) + len(shingles[b]) - intersection
        ):
            pairs[a, b] = intersection / union
    return pairs


def brute_force_classes(rows):
    pairs = brute_force_pairs(rows)
    cluster_ids = {doc_id: doc_id for doc_id, _ in rows}
    while any(cluster_ids[a] != cluster_ids[b] for a, b in pairs):
        for a, b in pairs:
            cluster_ids[a] = cluster_ids[b] = min(cluster_ids[a], cluster_ids[b])
    return sorted(
        (n, cluster_ids[n], sum(n in pair for pair in pairs)) for n in cluster_ids
    )


@pytest.fixture(scope="module")
def families():
    """Return texts derived from one another by up to two word substitutions, plus unrelated texts."""
    rng = random.Random(4)
    texts = [random_text(rng, n_words) for n_words in (3, 30, 90, 200)]
    for _ in range(250):
        words = rng.choice(texts).split()
        for _ in range(rng.randint(0, 2)):
            words[rng.randrange(len(words))] = random_text(rng, 1)
        texts.append(" ".join(words))
    texts += [random_text(rng, rng.randint(1, 80)) for _ in range(50)]
    return list(zip(rng.sample(range(-1000, 1000), len(texts)), texts))


@pytest.mark.parametrize("block_size", [6, 128])
def test_clusters_and_link_counts_match_brute_force(large, families, block_size):
    result = cluster_near_duplicates(
        make_df(large, families), JaccardSettings(block_size=block_size)
    )
    assert sorted(map(tuple, result.collect())) == brute_force_classes(families)


def test_each_similar_pair_of_distinct_texts_is_returned_once(spark, families):
    pairs, members = find_similar_pairs(
        make_df(spark, families), JaccardSettings(block_size=10)
    )
    min_id_by_text = {text: doc_id for doc_id, text in sorted(families, reverse=True)}
    expected = brute_force_pairs(
        [(doc_id, text) for text, doc_id in min_id_by_text.items()]
    )
    assert sorted(map(tuple, pairs.collect())) == [
        (*pair, similarity) for pair, similarity in expected.items()
    ]
    text_ids = dict(members.select("id", "text_id").collect())
    assert text_ids == {doc_id: min_id_by_text[text] for doc_id, text in families}


def test_similarity_threshold_is_inclusive(spark):
    words = random_text(random.Random(2), 14).split()
    rows = [(size, " ".join(words[:size])) for size in (14, 12, 11)]
    pairs = find_similar_pairs(make_df(spark, rows)).pairs.collect()
    assert sorted(map(tuple, pairs)) == [(11, 12, 7 / 8), (12, 14, 0.8)]


def test_pruning_thresholds_match_beta_posterior():
    settings = JaccardSettings()
    grid = np.linspace(0, 1, 200_001)

    def posterior(n_matches, n_compared):
        density = grid**n_matches * (1 - grid) ** (n_compared - n_matches)
        return density[grid >= settings.threshold].sum() / density.sum()

    for n_compared in (32, 128, 256):
        min_matches = settings.least_matches(n_compared)
        assert (
            posterior(min_matches - 1, n_compared)
            < settings.tolerance
            <= posterior(min_matches, n_compared)
        )


@pytest.mark.parametrize("similarity, survivors", [(0.5, 0), (0.8, 2_000)])
def test_pruning_drops_only_low_similarity_pairs(similarity, survivors):
    minhashes = np.random.default_rng(0).random((2_001, 256)) >= similarity
    minhashes[0] = False
    min_matches = {n: JaccardSettings().least_matches(n) for n in range(32, 257, 32)}
    assert (
        len(
            prune_candidates(
                minhashes, np.zeros(2_000, int), np.arange(1, 2_001), min_matches
            )[0]
        )
        == survivors
    )


def test_handles_edge_case_rows(spark):
    clusters = sorted(
        map(tuple, cluster_near_duplicates(make_edge_case_documents(spark)).collect())
    )
    assert clusters == [*[(n, n, 0) for n in (-7, 1, 2, 3, 4)], (5, 5, 1), (6, 5, 1)]
    deduplicated = drop_near_duplicates(make_edge_case_documents(spark)).collect()
    assert sorted((row.doc_id for row in deduplicated), key=str) == [
        -7,
        1,
        2,
        3,
        4,
        5,
        None,
    ]
    assert keeps_clashing_columns(deduplicated)
    assert cluster_near_duplicates(make_df(spark, [])).collect() == []


def test_job_matches_brute_force(spark, tiny_dir):
    rows = read_table(spark, tiny_dir, "documents").select("doc_id", "text").collect()
    result = near_duplicate_classes(spark, tiny_dir).collect()
    assert sorted(map(tuple, result)) == brute_force_classes(rows)
