import random
from collections import Counter
from fractions import Fraction
from itertools import product

import pytest
from pyspark.sql.functions import array, col, lit, when

from mentionrank.llm.mixing import (
    COST_STEPS,
    plan_mix,
    solve_min_cost_flow,
    allocate_budget,
)
from mentionrank.llm.queries import mixed_sources
from tests.llm.samples import make_df, keeps_clashing_columns, make_edge_case_documents

TAGGED_DOCUMENT_SCHEMA = "doc_id long, text string, tags array<string>"


def score_allocation(allocation, supplies):
    """Return a sort key that prefers more allocated words, then a lower total stepwise cost."""
    used = Counter()
    for (pattern, _), n_words in allocation.items():
        used[pattern] += n_words
    costs = (
        -(-word * COST_STEPS // supplies[p])
        for p in used
        for word in range(1, used[p] + 1)
    )
    return used.total(), -sum(costs)


def is_feasible(allocation, supplies, quotas):
    return all(
        sum(n_words for arc, n_words in allocation.items() if node in arc) <= capacity
        for node, capacity in [
            *quotas.items(),
            *((p, 2 * size) for p, size in supplies.items()),
        ]
    )


@pytest.mark.parametrize("seed", range(25))
def test_min_cost_flow_matches_brute_force_optimum(seed):
    rng = random.Random(seed)
    patterns = rng.sample([("a",), ("c",), ("a", "b"), ("b", "c"), ("a", "c")], 3)
    supplies = {pattern: rng.randint(1, 3) for pattern in patterns}
    quotas = {source: rng.randint(0, 4) for source in "abc"}
    arcs = [(pattern, source) for pattern in patterns for source in pattern]
    candidates = (
        dict(zip(arcs, x)) for x in product(*[range(quotas[s] + 1) for _, s in arcs])
    )
    best_score = max(
        score_allocation(c, supplies)
        for c in candidates
        if is_feasible(c, supplies, quotas)
    )

    flows = solve_min_cost_flow(supplies, quotas, max_repeats=2)
    allocation = {
        (pattern, source): flows[source].get(pattern, 0) for pattern, source in arcs
    }
    assert (
        is_feasible(allocation, supplies, quotas)
        and score_allocation(allocation, supplies) == best_score
    )


def test_excess_budget_is_redistributed_within_source_limits():
    limits = {"a": 20, "b": 30, "c": 99, "d": 9}
    targets = allocate_budget(Fraction(80), {"a": 5, "b": 2, "c": 1}, limits)
    assert targets == {"a": 20, "b": 30, "c": 30, "d": 0}


def test_multi_source_documents_are_assigned_to_avoid_oversampling(spark):
    tags = [["news"]] * 200 + [["news", "french"]] * 100 + [["french"]] * 100
    documents = make_df(
        spark, [(n, "a b c d", x) for n, x in enumerate(tags)], TAGGED_DOCUMENT_SCHEMA
    )
    mix = plan_mix(documents, col("tags"), {"news": 1, "french": 1})
    assignments = sorted(
        (row.doc_id, row.mix_source, row.copy) for row in mix.apply(documents).collect()
    )
    assert assignments == [(n, "news" if n < 200 else "french", 0) for n in range(400)]


def test_sampling_depends_on_seed_but_not_partitioning(large):
    rows = [(n, "w " * (1 + n % 7), ["hot" if n % 10 else "rare"]) for n in range(600)]

    def collect_uses(partitions, seed):
        documents = make_df(large, rows, TAGGED_DOCUMENT_SCHEMA, partitions)
        mix = plan_mix(
            documents, col("tags"), {"hot": 3, "rare": 1}, budget=0.6, seed=seed
        )
        return dict(mix.documents.select("id", "uses").collect())

    assert collect_uses(1, seed=0) == collect_uses(7, seed=0) != collect_uses(7, seed=1)


def test_handles_edge_case_rows(spark):
    documents = make_edge_case_documents(spark)
    memberships = when(col("doc_id") != 6, array(lit(None)))
    rows = (
        plan_mix(documents, memberships, {None: 1}, budget=9).apply(documents).collect()
    )
    assert Counter(row.doc_id for row in rows) == {4: 2, 5: 4, -7: 2}
    assert keeps_clashing_columns(rows)
    assert (
        plan_mix(
            make_df(spark, [], TAGGED_DOCUMENT_SCHEMA), col("tags"), {}
        ).documents.collect()
        == []
    )


def test_job_samples_each_source_close_to_its_target(spark, small_dir):
    rows = mixed_sources(spark, small_dir).collect()
    sources = sorted({(row.source, row.source_size, row.target) for row in rows})
    assert sum(x[2] for x in sources) == pytest.approx(
        1.5 * sum(row.size for row in rows)
    )
    target_per_weight = max(x[2] / (5, 2, 1)[n % 3] for n, x in enumerate(sources))
    for n, (source, size, target) in enumerate(sources):
        source_rows = [row for row in rows if row.source == source]
        assert size == sum(row.size for row in source_rows)
        assert target == pytest.approx(
            min(2 * size, target_per_weight * (5, 2, 1)[n % 3])
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2 + 1
        )
        assert {row.taken / row.size for row in source_rows} in (
            {0, 1},
            {1},
            {1, 2},
            {2},
        )
