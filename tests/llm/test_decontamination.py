import random
from itertools import product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from corpus_pipeline import remove_contaminated
from mentionrank.llm.decontamination import decontaminate, find_contamination
from mentionrank.llm.edit_search import (
    ItemIndex,
    substring_edit_distance,
    apply_random_edits,
)
from mentionrank.llm.queries import benchmark_contamination, read_table
from mentionrank.llm.texts import Texts
from mentionrank.llm.word_search import WordIndex
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    SHORT_TEXT,
    make_df,
    keeps_clashing_columns,
    make_edge_case_documents,
    random_text,
)

ITEM_SCHEMA = "item_id long, text string"


def collect_matches(documents, benchmark, **options):
    rows = find_contamination(documents, benchmark, **options).collect()
    return {row.doc_id: list(map(tuple, row.matches)) for row in rows if row.matches}


@given(st.text("abc", min_size=1, max_size=9), st.text("abc", max_size=14))
def test_bit_parallel_distance_matches_dynamic_programming(pattern, text):
    row = [0] * (len(text) + 1)
    for i, pattern_char in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_char != text_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    assert substring_edit_distance(pattern, text) == min(row)


@pytest.mark.parametrize("screen", [True, False])
def test_recall_at_max_allowed_edits(screen):
    rng = random.Random(5)
    edit_rng = np.random.default_rng(99)
    items = [random_text(rng, n_words) for n_words in (8, 15, 30, 45, 60, 200)]
    index = ItemIndex(items, edit_rate=0.05, recall=0.95, seed=0)
    expected_items = [n % len(items) for n in range(180)]
    edited = [
        apply_random_edits(items[n], index.allowed[n], edit_rng) for n in expected_items
    ]
    embedded = [
        f"{random_text(rng, 9)} {copy} {random_text(rng, 9)}" for copy in edited
    ]
    texts = Texts.folded([*embedded, random_text(rng, 500)])
    matches = list(index.search(texts, screen))
    for text_idx, item_idx, distance in matches:
        assert item_idx == expected_items[text_idx]
        assert distance == substring_edit_distance(
            items[item_idx], texts.string(*texts.offsets[text_idx : text_idx + 2])
        )
    assert len(matches) >= 0.95 * len(expected_items)


@pytest.mark.parametrize("block_bytes", [300, 4_000_000])
def test_matches_normalized_text_within_edit_threshold(spark, block_bytes):
    rng = random.Random(8)
    question = random_text(rng, 40)[:199] + "x"
    other = random_text(rng, 30)
    unspaced = "".join(chr(0x4E00 + rng.randrange(500)) for _ in range(40))
    benchmark = [
        (1, question),
        (1, question),
        (2, other),
        (3, unspaced),
        (4, "ka"),
        (5, None),
    ]
    documents = [
        (10, f'{random_text(rng, 50)}:"{question}"{random_text(rng, 50)}'),
        (11, question.upper().replace(" ", ",\n")),
        (12, question[:-10] + "q" * 10),
        (13, question[:-11] + "q" * 11),
        (14, f"{other} {question}"),
        (15, f"語語語{unspaced}語"),
        (16, random_text(rng, 300)),
    ]
    tables = make_df(spark, documents), make_df(spark, benchmark, ITEM_SCHEMA)
    matches = collect_matches(*tables, block_bytes=block_bytes)
    assert matches == {
        10: [(1, 0)],
        11: [(1, 0)],
        12: [(1, 10)],
        14: [(1, 0), (2, 0)],
        15: [(3, 0)],
    }


def test_query_plan_has_one_index_regardless_of_block_count(spark):
    long_words = LONG_TEXT.split()
    short_words = SHORT_TEXT.split()
    passages = [
        short_words[:30],
        long_words[:30],
        ["ka"],
        short_words[30:],
        long_words[-30:],
    ]
    benchmark = make_df(spark, enumerate(map(" ".join, passages)), ITEM_SCHEMA)
    result = find_contamination(
        make_edge_case_documents(spark), benchmark, block_bytes=1 << 7
    )
    assert (
        result._jdf.queryExecution().optimizedPlan().toString().count("over_batch(")
        == 1
    )

    rows = result.collect()
    expected = {SHORT_TEXT: [0, 3], LONG_TEXT: [1, 4]}
    assert len(rows) == len(EDGE_CASE_ROWS) and keeps_clashing_columns(rows)
    assert all(
        [match.item_id for match in row.matches] == expected.get(row.text, [])
        for row in rows
    )


def test_handles_edge_case_rows(spark):
    benchmark = make_df(spark, [(None, " ".join(LONG_TEXT.split()[-30:]))], ITEM_SCHEMA)
    assert collect_matches(make_edge_case_documents(spark), benchmark) == {
        4: [(None, 0)]
    }
    clean_rows = decontaminate(make_edge_case_documents(spark), benchmark).collect()
    assert len(clean_rows) == len(EDGE_CASE_ROWS) - 1 and keeps_clashing_columns(
        clean_rows
    )
    assert (
        collect_matches(
            make_edge_case_documents(spark), make_df(spark, [], ITEM_SCHEMA)
        )
        == {}
    )
    assert collect_matches(make_df(spark, []), benchmark) == {}


def test_job_finds_all_exact_matches_and_bounds_edit_distance(spark, small_dir):
    texts = dict(
        read_table(spark, small_dir, "documents").select("doc_id", "text").collect()
    )
    items = dict(read_table(spark, small_dir, "benchmark").collect())
    exact_matches = {(n, m) for n in texts for m in items if items[m] in texts[n]}
    rows = benchmark_contamination(spark, small_dir).collect()
    matches = {(row.doc_id, match.item_id) for row in rows for match in row.matches}
    assert len(rows) == len(texts) and exact_matches and exact_matches <= matches
    assert all(
        substring_edit_distance(items[m], texts[n]) <= 0.1 * len(items[m])
        for n, m in matches
    )


def test_job_and_pipeline_detect_copies_with_up_to_three_word_edits(spark, tmp_path):
    rng = random.Random(3)
    items = [random_text(rng, n_words) for n_words in (15, 16, 24, 38, 59)]
    # The edited copies are synthetic test data.
    texts, expected_matches = [], {}
    for item_id, n_edits, edit_type in product(
        range(len(items)), (1, 2, 3), ("drop", "change", "add")
    ):
        words = items[item_id].split()
        for pos in sorted(rng.sample(range(len(words)), n_edits), reverse=True):
            words[pos : pos + (edit_type != "add")] = (
                [] if edit_type == "drop" else ["q" * 12]
            )
        expected_matches[len(texts)] = [item_id]
        texts.append(" ".join([random_text(rng, 9), *words, random_text(rng, 9)]))
    texts += [item[: len(item) // 2] for item in items]
    documents = make_df(spark, enumerate(texts)).selectExpr(
        "*", "'' lang", "'' source", "0 n_chars"
    )
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    make_df(spark, enumerate(items), ITEM_SCHEMA).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )

    rows = (
        benchmark_contamination(spark, str(tmp_path)).filter("contaminated").collect()
    )
    assert {
        row.doc_id: [match.item_id for match in row.matches] for row in rows
    } == expected_matches
    clean_rows = remove_contaminated(spark, documents, str(tmp_path)).collect()
    assert sorted(row.doc_id for row in clean_rows) == list(
        range(len(expected_matches), len(texts))
    )


def test_word_search_matches_brute_force():
    rng = random.Random(4)
    items = [rng.choices(["a", "bb"], k=n_words) for n_words in range(1, 36)]
    texts = [rng.choices(["a", "bb"], k=n_words) for n_words in range(80)]
    index = WordIndex([" ".join(item) for item in items], word_edits=3)
    matches = index.search(Texts.folded([" ".join(text) for text in texts]))
    pairs = product(
        range(len(texts)),
        (m for m, max_edits in enumerate(index.allowed) if max_edits > 0),
    )
    expected = {
        (n, m)
        for n, m in pairs
        if substring_edit_distance(items[m], texts[n]) <= index.allowed[m]
    }
    assert expected and {match[:2] for match in matches} == expected
    assert all(
        not list(index.search(Texts.folded([text]))) for text in ("", "a", "a bb a bb")
    )
