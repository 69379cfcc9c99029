import random

import pytest

from mentionrank.llm.quality_rules import (
    BASE_COUNTS,
    Rule,
    fit_label_model,
    evaluate_quality,
    compute_text_signals,
)
from mentionrank.llm.queries import quality_verdicts, read_table
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    make_df,
    make_edge_case_documents,
    uses_python_udf,
)


def test_base_counts_match_expected_values(spark):
    phrase = "a b c d e f g h"
    cases = {
        "é😀\u00a0x\x0b<#>\r\n": (2, 7, 3, 0, 0),
        "one\n\n \n\n \none\none \none": (4, 12, 0, 2, 0),
        "z " * 8: (8, 8, 0, 0, 0),
        "z " * 9: (9, 9, 0, 0, 9),
        f"{phrase} x {phrase}\ty": (18, 18, 0, 0, 16),
        f"{phrase} i\n{phrase} i": (18, 18, 0, 1, 18),
        f"{phrase[2:]} x {phrase[2:]}": (15, 15, 0, 0, 0),
    }
    rows = (
        compute_text_signals(make_df(spark, enumerate(cases)))
        .orderBy("id")
        .select(*BASE_COUNTS)
        .collect()
    )
    assert list(map(tuple, rows)) == list(cases.values())


def test_base_rule_threshold_boundaries(spark):
    def make_text(n_repeated, n_unique):
        return " ".join(
            [f"r{n}" for n in range(n_repeated)] * 2
            + [f"w{n}" for n in range(n_unique)]
        )

    texts = [make_text(0, 19), make_text(0, 20), make_text(15, 70), make_text(15, 69)]
    rows = sorted(
        evaluate_quality(make_df(spark, enumerate(texts)), min_probability=0).collect()
    )
    assert [row.base_failed for row in rows] == [True, False, False, True]
    assert all(row.kept != row.base_failed for row in rows)


def test_label_model_recovers_accuracies_unsupervised_and_beats_all_must_pass(spark):
    rng = random.Random(3)
    good_accuracies = [0.98, 0.95, 0.9, 0.9, 0.6]
    bad_accuracies = [0.9, 0.7, 0.85, 0.6, 0.5]

    def simulate_votes(is_good):
        correct_flags = [
            rng.random() < accuracy
            for accuracy in (good_accuracies if is_good else bad_accuracies)
        ]
        return [
            0 if rng.random() < 0.2 else 1 if is_correct == is_good else -1
            for is_correct in correct_flags
        ]

    rows = [
        (1, is_good, simulate_votes(is_good))
        for is_good in (rng.random() < 0.75 for _ in range(20_000))
    ]
    signals = make_df(spark, rows, "n_words long, good boolean, votes array<int>")
    rules = [Rule(f"rule_{n}", f"votes[{n}] > 0", f"votes[{n}] < 0") for n in range(5)]
    model = fit_label_model(signals, rules)
    assert model.good_share == pytest.approx(0.75, abs=0.02)
    assert model.right_on_good == pytest.approx(good_accuracies, abs=0.03)
    assert model.right_on_bad == pytest.approx(bad_accuracies, abs=0.03)
    errors = signals.filter((model.posterior() >= 0.5) != signals.good).count()
    assert 4 * errors < sum((min(votes) >= 0) != is_good for _, is_good, votes in rows)


def test_handles_edge_case_rows(spark):
    rows = evaluate_quality(make_edge_case_documents(spark)).collect()
    word_counts = sorted(((row.doc_id, row.n_words) for row in rows), key=str)
    assert word_counts == sorted(
        ((n, len((text or "").split())) for n, text in EDGE_CASE_ROWS), key=str
    )
    assert all(not row.kept and not any(row.votes) for row in rows if row.n_words == 0)
    assert all(0 <= row.quality_probability <= 1 for row in rows)
    assert evaluate_quality(make_df(spark, [])).collect() == []


def test_job_matches_sql_and_labels(spark, small_dir, by_sql):
    rows = quality_verdicts(spark, small_dir).collect()
    assert sorted(row[:6] for row in rows) == by_sql("text_counts")
    labels = dict(
        read_table(spark, small_dir, "labels").select("doc_id", "quality").collect()
    )
    passed = [row for row in rows if row.doc_id in labels and not row.base_failed]
    correct_flags = [row.kept == labels[row.doc_id] for row in passed]
    assert sum(correct_flags) >= 0.98 * len(correct_flags)
    assert not uses_python_udf(
        compute_text_signals(read_table(spark, small_dir, "documents"))
    )
