import hashlib
import os
import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from mentionrank.llm import suffix_dedup
from mentionrank.llm.queries import deduplicated_bytes, read_table
from mentionrank.llm.suffix_dedup import SortSettings, remove_repeated_spans
from mentionrank.llm.suffix_runs import (
    common_prefix_lengths,
    front_code,
    front_decode,
    merge_runs,
)
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    SHORT_TEXT,
    make_df,
    keeps_clashing_columns,
    make_edge_case_documents,
    random_text,
)


def brute_force(rows, window):
    """Return each document's removed spans and retained bytes, using a set of all windows seen."""
    seen, result = set(), {}
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        removed_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                removed_mask[start : start + window] = b"x" * window
            seen.add(data[start : start + window])
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )
        result[doc_id] = [
            run.span() for run in re.finditer(b"x+", removed_mask)
        ], kept_bytes
    return result


def outcome(rows):
    return {
        row.doc_id: (list(map(tuple, row.removed)), bytes(row.kept_bytes))
        for row in rows
    }


def make_overlapping_texts(seed, alphabet, max_segment_length):
    """Generate texts from random characters, repeating patterns and substrings of existing texts."""
    rng, texts = random.Random(seed), [""]
    for _ in range(120):
        text = ""
        for _ in range(rng.randint(0, 5)):
            source = rng.choice([*texts, text])
            size = rng.randint(1, max_segment_length)
            start = rng.randint(0, len(source))
            random_chars = "".join(rng.choices(alphabet, k=size))
            substring = source[start : start + size]
            text += rng.choice(
                [random_chars, (random_chars[:3] * size)[:size], substring, substring]
            )
        texts.append(text)
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts))


def compute_lcp_array(strings):
    return [len(os.path.commonprefix(pair)) for pair in zip([b"", *strings], strings)]


@given(
    st.lists(
        st.lists(st.text("\0ab", max_size=5).map(str.encode)), min_size=1, max_size=9
    )
)
def test_loser_tree_returns_sorted_order_and_lcp_array(runs):
    runs = [sorted(run) for run in runs]
    run_indices, lcps = merge_runs([zip(run, compute_lcp_array(run)) for run in runs])
    iterators = [iter(run) for run in runs]
    merged = [next(iterators[run_idx]) for run_idx in run_indices]
    assert merged == sorted(string for run in runs for string in run)
    assert lcps == compute_lcp_array(merged)


def test_loser_tree_does_not_rescan_known_prefixes():
    reads = []

    class ReadTrackingBytes(bytes):
        def __getitem__(self, index):
            reads.append(index)
            return super().__getitem__(index)

    runs = [
        [b"p" * 50 + b"%04d" % n for n in range(start, 800, 8)] for start in range(8)
    ]
    merge_runs(
        [zip(map(ReadTrackingBytes, run), compute_lcp_array(run)) for run in runs]
    )
    initial_comparisons = len(runs) - 1
    # Each initial comparison scans both prefixes once, and each empty placeholder adds one read.
    assert (
        sum(index < 50 for index in reads)
        == 2 * 50 * initial_comparisons + initial_comparisons
    )


def test_front_coding_omits_shared_prefixes():
    strings = [b"", b"car", b"cart", b"cart", b"cat\0"]
    matrix = np.array([list(string.ljust(4, b"\0")) for string in strings], np.uint8)
    sizes = np.array([len(string) for string in strings])
    lcps = common_prefix_lengths(matrix, sizes)
    assert front_code(matrix, sizes, lcps) == b"cartt\0"
    assert list(front_decode(b"cartt\0", sizes, lcps)) == list(
        zip(strings, compute_lcp_array(strings))
    )


@pytest.mark.parametrize(
    "window, alphabet, crowd",
    [
        (100, "abcdé 語", 65_536),
        (100, "ab", 2),
        (12, "\0a", 65_536),
        (9, "\0ab", 20),
        (2, "abcdefghij", 5),
    ],
)
def test_matches_brute_force(spark, window, alphabet, crowd):
    rows = make_overlapping_texts(window, alphabet, 3 * window)
    documents = make_df(spark, rows, partitions=5)
    result = remove_repeated_spans(
        documents, window, settings=SortSettings(crowd=crowd)
    )
    assert outcome(result.collect()) == brute_force(rows, window)


@pytest.mark.parametrize("crowd", [3, 512])
def test_multilevel_sort_with_small_slices_and_runs_matches_brute_force(
    spark, monkeypatch, crowd
):
    monkeypatch.setattr(suffix_dedup, "_SLICE_BYTES", 700)
    rows = make_overlapping_texts(3, "abc \0", 2_000)
    settings = SortSettings(
        run_bytes=20_000, fan_out=4, bucket_suffixes=300, crowd=crowd
    )
    result = remove_repeated_spans(make_df(spark, rows), settings=settings)
    assert outcome(result.collect()) == brute_force(rows, 100)


def test_duplicate_span_requires_full_window_within_one_document(spark):
    shared = random_text(random.Random(1), 60).encode("ascii", "ignore").decode()[:100]
    texts = [f"<{shared}>", shared[:99] + "!", shared[:50], shared[50:], f"[{shared}]"]
    rows = enumerate(texts, 1)
    result = outcome(
        remove_repeated_spans(make_df(spark, rows, partitions=1)).collect()
    )
    assert [result[n][0] for n in range(1, 6)] == [[], [], [], [], [(1, 101)]]


def test_handles_edge_case_rows(spark):
    rows = remove_repeated_spans(make_edge_case_documents(spark)).collect()
    expected = brute_force({row for row in EDGE_CASE_ROWS if row[0] is not None}, 100)
    assert outcome(rows) == {**expected, None: ([], SHORT_TEXT.encode())}
    assert len(rows) == len(EDGE_CASE_ROWS) and keeps_clashing_columns(rows)
    assert remove_repeated_spans(make_df(spark, [])).collect() == []


def test_job_matches_brute_force(spark, small_dir):
    texts = dict(
        read_table(spark, small_dir, "documents").select("doc_id", "text").collect()
    )
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, (spans, kept_bytes) in brute_force(texts.items(), 100).items()
        for size in [len(texts[doc_id].encode())]
    ]
    assert (
        sorted(map(tuple, deduplicated_bytes(spark, small_dir).collect())) == expected
    )
