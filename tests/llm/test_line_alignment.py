import random
from collections import Counter
from itertools import pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st

from mentionrank.llm.line_alignment import patience_matches, remove_shared_blocks
from mentionrank.llm.queries import deduplicated_lines, read_table
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    make_df,
    keeps_clashing_columns,
    make_edge_case_documents,
    random_text,
)


def find_maximal_common_runs(reference, lines):
    """Yield the index range in ``lines`` of each maximal contiguous match with ``reference``."""
    matches = {
        (i, j) for i, a in enumerate(reference) for j, b in enumerate(lines) if a == b
    }
    for i, j in (x for x in matches if (x[0] - 1, x[1] - 1) not in matches):
        yield range(
            j,
            j + next(n for n in range(len(lines) + 1) if (i + n, j + n) not in matches),
        )


def brute_force(rows, min_block_chars, rare_limit=16):
    """Remove duplicate blocks by comparing each text with every earlier one at all line offsets."""
    texts = [(n, text.split("\n")) for n, text in sorted(rows)]
    result = {}
    doc_freq = Counter(line for _, lines in texts for line in set(lines))
    for doc_idx, (doc_id, lines) in enumerate(texts):
        removed, sizes = set(), [len(line.strip(" \t\r")) for line in lines]
        for _, reference in texts[:doc_idx]:
            for run in find_maximal_common_runs(reference, lines):
                size = sum(sizes[n] for n in run)
                max_rare_size = max(
                    sizes[n] if doc_freq[lines[n]] <= rare_limit else 0 for n in run
                )
                is_full_copy = size == sum(sizes) > 0 and (
                    max_rare_size or lines == reference
                )
                if size >= min_block_chars or max_rare_size >= 30 or is_full_copy:
                    removed.update(run)
        result[doc_id] = "\n".join(
            line for n, line in enumerate(lines) if n not in removed
        )
    return result


def collect_cleaned_texts(spark, rows, **options):
    cleaned = remove_shared_blocks(make_df(spark, rows), **options)
    return dict(cleaned.select("doc_id", "text").collect())


@given(st.text("abcdef", max_size=14), st.text("abcdef", max_size=14))
def test_alignment_is_maximal_common_subsequence(first, second):
    matches = patience_matches(first, second)
    assert all(first[i] == second[j] for i, j in matches)
    for (i, j), (k, l) in pairwise([(-1, -1), *matches, (len(first), len(second))]):
        assert i < k and j < l
        assert not set(first[i + 1 : k]) & set(second[j + 1 : l])


def test_alignment_prefers_unique_line_over_longer_repeated_run():
    assert patience_matches("U---a", "---Ub") == [(0, 3)]


def test_block_removal_includes_blank_and_common_lines(spark):
    line_one = "1" * 60
    line_two = "2" * 60
    footer = "All rights reserved."
    rows = [
        (1, f"{line_one}\n\n{footer}\n{line_two}\nend of the first"),
        (
            2,
            f"start of the second\n{line_one}\n\n{footer}\n{line_two}\nits own\n{footer}",
        ),
        (3, f"{line_one}\ntoo little in common\n{footer}"),
    ]
    expected = {
        2: f"start of the second\nits own\n{footer}",
        3: f"too little in common\n{footer}",
    }
    assert collect_cleaned_texts(spark, rows) == {**dict(rows), **expected}


def test_matches_brute_force_when_all_lines_are_rare(large):
    rng, texts = random.Random(6), [["", "menu"]]
    for _ in range(80):
        lines = []
        for _ in range(rng.randint(1, 5)):
            source = rng.choice(texts)
            start = rng.randrange(len(source))
            lines += rng.choice(
                [source[start : start + 4], [random_text(rng, rng.randint(1, 6))], [""]]
            )
        texts.append(lines)
    rows = list(zip(rng.sample(range(500), len(texts)), map("\n".join, texts)))
    cleaned = collect_cleaned_texts(large, rows, rare_limit=100, min_block_chars=25)
    assert cleaned == brute_force(rows, 25, rare_limit=100)


def test_high_frequency_passage_is_kept_only_in_first_document(large):
    passage = "x" * 70 + "\n" + "y" * 70
    rows = [(n, f"head {n}\n{passage}\ntail {n}") for n in range(400)]
    expected = {n: f"head {n}\ntail {n}" for n in range(1, 400)}
    assert collect_cleaned_texts(large, rows) == {**dict(rows), **expected}


def test_concatenation_of_earlier_documents_keeps_only_unique_lines(spark):
    rows = [
        (n, "\n".join(f"line {k} of text {n}" for k in range(9))) for n in range(500)
    ]
    concatenated = "\n".join(f"chapter {n}\n{text}" for n, text in rows)
    headings = "\n".join(f"chapter {n}" for n in range(500))
    assert collect_cleaned_texts(spark, [*rows, (500, concatenated)]) == {
        **dict(rows),
        500: headings,
    }


def test_handles_edge_case_rows(spark):
    rows = remove_shared_blocks(make_edge_case_documents(spark)).collect()
    expected = [(6, "") if row[0] == 6 else row for row in EDGE_CASE_ROWS]
    assert sorted(((row.doc_id, row.text) for row in rows), key=str) == sorted(
        expected, key=str
    )
    assert keeps_clashing_columns(rows)
    assert collect_cleaned_texts(spark, []) == {}


def test_job_matches_brute_force(spark, tiny_dir):
    rows = read_table(spark, tiny_dir, "documents").select("doc_id", "text").collect()
    result = deduplicated_lines(spark, tiny_dir).select("doc_id", "text").collect()
    assert dict(result) == brute_force(rows, 100)


def test_removes_block_of_common_lines_first_seen_in_separate_documents(spark):
    short_block = [letter * 40 for letter in "abc"]
    long_block = ["d" * 100, "", "e" * 10]
    single_line_texts = [*short_block, long_block[0], long_block[2]]
    blocks = [short_block] * 5 + [long_block] * 5
    texts = [
        *single_line_texts,
        *("\n".join([f"own {n}", *block]) for n, block in enumerate(blocks)),
    ]
    documents = make_df(spark, enumerate(texts))
    expected = {n: [1, 2, 3] for n in [*range(6, 10), *range(11, 15)]} | {10: [1]}
    # When the 40-character lines count as rare, each one is also removed individually.
    for rare_limit, extra_removals in ((2, {}), (100, {5: [1, 2, 3]})):
        rows = remove_shared_blocks(documents, rare_limit).collect()
        removed = {row.doc_id: row.removed_lines for row in rows if row.removed_lines}
        assert removed == expected | extra_removals


@pytest.mark.parametrize("rare_limit", [2, 100])
def test_reordered_and_repeated_passages_are_kept_only_in_first_document(
    spark, rare_limit
):
    moved, a, b, repeated = (letter * 120 for letter in "pabt")
    rows = {0: f"own\n{moved}\nmenu", 100: f"{a}\n{b}", 200: f"{repeated}\nend"}
    expected = dict(rows)
    for n in range(1, 21):
        rows[n], expected[n] = (
            f"menu\nown {n}\n{moved}\nend {n}",
            f"menu\nown {n}\nend {n}",
        )
        rows[100 + n], expected[100 + n] = f"{b}\n{a}", ""
        rows[200 + n], expected[200 + n] = (
            f"{repeated}\nbetween {n}\n{repeated}",
            f"between {n}",
        )
    assert collect_cleaned_texts(spark, rows.items(), rare_limit=rare_limit) == expected


@pytest.mark.parametrize("rare_limit", [2, 16, 100])
def test_shuffled_lines_match_brute_force_regardless_of_rare_limit(large, rare_limit):
    rng = random.Random(7)
    pool = [
        "",
        "",
        " ",
        *(random_text(rng, 9)[: rng.randint(3, 28)] for _ in range(25)),
    ]
    rows = [(n, "\n".join([f"own {n}", *rng.choices(pool, k=9)])) for n in range(60)]
    cleaned = collect_cleaned_texts(
        large, rows, rare_limit=rare_limit, min_block_chars=25
    )
    assert cleaned == brute_force(rows, 25)


def test_removes_short_block_with_rare_line_but_keeps_boilerplate(spark):
    quote, banner = "q" * 30, "b" * 60
    rows = {n: f"own {n}\n{banner}" for n in range(20)}
    rows |= {
        20: f"first\n{quote}\n\nso be it",
        21: f"{quote}\n\nso be it\nsecond\n{banner}",
    }
    assert collect_cleaned_texts(spark, rows.items()) == rows | {
        21: f"second\n{banner}"
    }


@pytest.mark.parametrize("rare_limit", [2, 100])
def test_fully_duplicated_short_text_is_emptied(spark, rare_limit):
    rows = {n: "hi\n\nthere" for n in range(20)} | {
        20: "one\ntwo\nthree",
        21: "two\nthree",
    }
    emptied = dict.fromkeys([*range(1, 20), 21], "")
    assert (
        collect_cleaned_texts(spark, rows.items(), rare_limit=rare_limit)
        == rows | emptied
    )
