"""Line deduplication by aligning overlapping documents with patience diff.

Documents that share a rare line probably overlap. Each candidate pair is aligned on its line
hashes, and shared blocks are removed from the later document. Unlike per-line frequency filtering,
this removes a copied passage along with its blank and common lines, but preserves those lines where
they occur in isolation. Full texts are shuffled only once, to join them with their deletions.

Alignment preserves order, so it misses moved or repeated blocks; these are found by hash lookup.
Hash lookup also handles blocks with no rare line, which occur in too many documents to compare
pairwise.
"""

from bisect import bisect_left
from collections import Counter
from collections.abc import Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    arrow_udf,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    inline,
    length,
    lit,
    sequence,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from mentionrank.functions.arrays import let
from mentionrank.llm.frames import (
    select_with_id,
    skew_join,
    checkpoint_and_clean_shuffle,
    text_or_empty,
    join_lookup,
)
from mentionrank.llm.texts import SpanHasher, group_into_lists
from mentionrank.operators.joins import salted_join
from mentionrank.operators.ordering import first_per_key
from mentionrank.session import materialize


def remove_shared_blocks(
    documents: DataFrame,
    rare_limit: int = 16,
    min_block_chars: int = 100,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_line_chars: int = 30,
) -> DataFrame:
    """Remove every block of lines that also occurs in a document with a smaller id.

    A block is a run of consecutive lines that is identical in both texts, regardless of position or
    repetition, and has at least ``min_block_chars`` characters after trimming each line. A line is
    rare if it occurs in at most ``rare_limit`` documents, each of which is paired with all earlier
    ones. Frequent duplicates are still removed: a block with no rare line is kept only in the first
    document that contains it. Lines are split on line feeds and compared by 64-bit hash, always
    against the original input.

    A shorter block is also removed if it is distinctive: it contains a rare line of at least
    ``min_line_chars`` characters, or it contains any rare line and is the text's entire content.
    An exact duplicate of an earlier non-blank text is removed regardless of length or frequency.

    All rows are returned, with the text rewritten and ``removed_lines`` (zero-based line numbers)
    added or replaced. A text with all lines removed becomes empty. Null or empty texts and rows
    with a null id are unchanged. Duplicate rows count as one document and are rewritten identically.
    If an id has several different texts, only the one with the lowest hash is processed.
    """
    text = text_or_empty(text_column)
    lines = split(text, "\n")
    text_hash = xxhash64(text)
    df = select_with_id(documents, id_column, version=text_hash, lines=lines).select(
        "id",
        "version",
        transform("lines", lambda line: xxhash64(line)).alias("hashes"),
        transform("lines", _trimmed_length).alias("sizes"),
    )
    hashed_docs = materialize(first_per_key(df, ["id"], ["version"]))

    min_chars = max(min_block_chars, 1)
    nonblank_hashes = array_distinct(
        F.filter("hashes", lambda _, index: col("sizes")[index] > 0)
    )
    postings = materialize(
        _filter_shared_postings(
            hashed_docs.select("id", explode(nonblank_hashes).alias("line")), "line"
        )
    )
    is_rare = col("holders") <= rare_limit

    later_docs = hashed_docs.select("id", "version", "hashes", "sizes")
    earlier_docs = hashed_docs.select(
        col("id").alias("earlier"), col("hashes").alias("model")
    )
    # Join the earlier side last to avoid reshuffling it, as it may appear in very many pairs.
    pairs = _find_candidate_pairs(postings.filter(is_rare)).join(later_docs, "id")
    pairs = salted_join(materialize(pairs), earlier_docs, "earlier")

    def find_duplicate_lines(
        reference: np.ndarray,
        hashes: np.ndarray,
        sizes: np.ndarray,
        rare_hashes: np.ndarray,
    ) -> list:
        # Weight a distinctive line as a full block, so any block containing it meets the minimum.
        is_distinctive = (sizes >= min_line_chars) & np.isin(hashes, rare_hashes)
        return _find_shared_block_lines(
            reference,
            hashes,
            np.where(is_distinctive, min_chars, sizes),
            min(min_chars, sizes.sum()),
        )

    def align_batch(*columns: pa.Array) -> pa.Array:
        rows = ([cell.values.to_numpy() for cell in row] for row in zip(*columns))
        return pa.array(
            [find_duplicate_lines(*row) for row in rows], pa.list_(pa.int32())
        )

    duplicate_line = explode(
        arrow_udf(align_batch, "array<int>")("model", "hashes", "sizes", "rare")
    )
    deletions = checkpoint_and_clean_shuffle(
        pairs.select("id", "version", duplicate_line.alias("line"))
        .union(
            _find_common_block_lines(hashed_docs, postings.filter(~is_rare), min_chars)
        )
        .groupBy("id", "version")
        .agg(sort_array(collect_set("line")).alias("lines"))
    )

    def apply_deletion(deletion: Column) -> dict[str, Column]:
        removed_indices = deletion["lines"]
        cleaned_text = when(
            removed_indices.isNotNull(),
            array_join(_drop_lines(lines, removed_indices), "\n"),
        )
        return {
            text_column: coalesce(cleaned_text, col(text_column)),
            "removed_lines": coalesce(removed_indices, array()),
        }

    return join_lookup(
        documents,
        deletions,
        {"id": col(id_column), "version": text_hash},
        apply_deletion,
    )


def patience_matches(
    first: Sequence[int], second: Sequence[int]
) -> list[tuple[int, int]]:
    """Return the index pairs ``(i, j)`` matched by patience diff, in ascending order.

    Common prefixes and suffixes are matched first. Between them, the longest common subsequence of
    items unique to each side's range is matched, and its gaps are aligned the same way. If a gap
    has no such item, the n-th occurrences of each item are paired instead.
    """
    matches = []
    gaps = [(0, len(first), 0, len(second))]
    while gaps:
        i, i_end, j, j_end = gaps.pop()
        while i < i_end and j < j_end and first[i] == second[j]:
            matches.append((i, j))
            i, j = i + 1, j + 1
        while i < i_end and j < j_end and first[i_end - 1] == second[j_end - 1]:
            i_end, j_end = i_end - 1, j_end - 1
            matches.append((i_end, j_end))
        if i == i_end or j == j_end:
            continue
        anchors = [
            (i + a, j + b) for a, b in _find_anchors(first[i:i_end], second[j:j_end])
        ]
        if anchors:
            matches += anchors
            for a, b in [*anchors, (i_end, j_end)]:
                gaps.append((i, a, j, b))
                i, j = a + 1, b + 1
    return sorted(matches)


def _find_anchors(first: Sequence[int], second: Sequence[int]) -> list[tuple[int, int]]:
    """Return the longest chain of matching index pairs that is increasing on both sides."""
    first_index = _index_occurrences(first)
    second_index = _index_occurrences(second)
    common = [key for key in first_index if key in second_index]
    unique = [
        key
        for key in common
        if (key[0], 2) not in first_index and (key[0], 2) not in second_index
    ]
    # Patience sorting: for each pile, track the increasing subsequence ending at its top element.
    pile_tops, chains = [], [None]
    for key in unique or common:
        pile = bisect_left(pile_tops, second_index[key])
        pile_tops[pile : pile + 1] = [second_index[key]]
        chains[pile + 1 : pile + 2] = [
            ((first_index[key], second_index[key]), chains[pile])
        ]
    anchors, node = [], chains[-1]
    while node:
        anchor, node = node
        anchors.append(anchor)
    return anchors[::-1]


def _index_occurrences(items: Sequence[int]) -> dict[tuple[int, int], int]:
    """Map each ``(item, n)`` to the position of the item's n-th occurrence."""
    counts, positions = Counter(), {}
    for position, item in enumerate(items):
        counts[item] += 1
        positions[item, counts[item]] = position
    return positions


def _find_shared_block_lines(
    reference: np.ndarray, hashes: np.ndarray, sizes: np.ndarray, min_chars: int
) -> list[int]:
    """Return indices of lines in blocks of at least ``min_chars`` shared with ``reference``."""
    indices = _select_alignment_lines(hashes, reference)
    reference = reference[_select_alignment_lines(reference, hashes)]
    hashes = hashes[indices]
    sizes = sizes[indices]
    is_duplicate = np.zeros(len(indices), bool)
    matches = patience_matches(reference.tolist(), hashes.tolist())
    offsets = ((i - n, j - n, j) for n, (i, j) in enumerate(matches))
    for _, block in groupby(offsets, lambda match: match[:2]):
        lines = [j for *_, j in block]
        is_duplicate[lines] = sizes[lines].sum() >= min_chars
    if not set(reference.tolist()).isdisjoint(hashes[~is_duplicate].tolist()):
        is_duplicate |= _shared_block_mask(reference, hashes, sizes, min_chars)
    return indices[is_duplicate].tolist()


def _shared_block_mask(
    reference: np.ndarray, hashes: np.ndarray, sizes: np.ndarray, min_chars: int
) -> np.ndarray:
    """Return a mask of lines in blocks shared with ``reference``, regardless of block order."""
    size_by_hash = dict(zip(hashes.tolist(), sizes.tolist()))
    reference_sizes = np.array(
        [size_by_hash.get(line, 0) for line in reference.tolist()]
    )
    reference_blocks = SpanHasher(reference).between(
        *_find_shortest_spans(reference_sizes, min_chars)
    )
    starts, ends = _find_shortest_spans(sizes, min_chars)
    is_shared = np.isin(SpanHasher(hashes).between(starts, ends), reference_blocks)
    start_counts, end_counts = (
        np.bincount(x[is_shared], minlength=len(hashes) + 1) for x in (starts, ends)
    )
    return np.cumsum(start_counts - end_counts)[:-1] > 0


def _select_alignment_lines(hashes: np.ndarray, other_hashes: np.ndarray) -> np.ndarray:
    """Return indices of lines shared with ``other_hashes``, plus the first of each unshared run.

    This subset aligns the same way as the full text, and is small per pair even for very long texts.
    """
    is_shared = np.isin(hashes, other_hashes)
    return np.flatnonzero(is_shared | np.append(True, is_shared[:-1]))


def _find_candidate_pairs(rare_postings: DataFrame) -> DataFrame:
    """Return the ``(id, earlier)`` pairs to align, each with its shared ``rare`` lines."""
    rare_postings = rare_postings.select("line", "id")
    pairs = rare_postings.join(
        rare_postings.withColumnRenamed("id", "earlier"), "line"
    ).filter("earlier < id")
    return pairs.groupBy("id", "earlier").agg(collect_list("line").alias("rare"))


def _find_common_block_lines(
    hashed_docs: DataFrame, common_postings: DataFrame, min_chars: int
) -> DataFrame:
    """Return ``(id, version, line)`` for blocks of common lines found in an earlier document."""

    def hash_blocks(
        hashes: pa.Array, sizes: pa.Array, common_hashes: pa.Array
    ) -> pa.Array:
        return _hash_shortest_blocks(hashes, sizes, common_hashes, min_chars)

    candidate_docs = hashed_docs.join(
        common_postings.groupBy("id").agg(collect_list("line").alias("common")), "id"
    )
    blocks_udf = arrow_udf(
        hash_blocks, "array<struct<block: long, first: int, last: int>>"
    )
    block_postings = checkpoint_and_clean_shuffle(
        candidate_docs.select(
            "id", "version", inline(blocks_udf("hashes", "sizes", "common"))
        )
    )
    duplicates = _filter_shared_postings(block_postings, "block").filter(
        col("earlier") < col("id")
    )
    return duplicates.select(
        "id", "version", explode(sequence("first", "last")).alias("line")
    )


def _filter_shared_postings(postings: DataFrame, key: str) -> DataFrame:
    """Keep postings with a repeated key, adding its count (``holders``) and minimum id (``earlier``)."""
    counts = postings.groupBy(key).agg(
        count("*").alias("holders"), F.min("id").alias("earlier")
    )
    return skew_join(
        postings, materialize(counts.filter("holders > 1")), key, "holders"
    )


def _hash_shortest_blocks(
    hashes: pa.Array, sizes: pa.Array, common_hashes: pa.Array, min_chars: int
) -> pa.Array:
    """Return, per text, the hash and first and last line of each span from ``_find_shortest_spans``.

    A text too short for any span is treated as one block. Only blocks consisting entirely of common
    or blank lines are included.
    """
    line_hashes = hashes.flatten().to_numpy()
    line_sizes = sizes.flatten().to_numpy()
    offsets = np.append(0, np.cumsum(hashes.value_lengths().to_numpy()))
    text_indices = np.repeat(np.arange(len(hashes)), np.diff(offsets))
    is_rare = (line_sizes > 0) & ~np.isin(
        line_hashes, common_hashes.flatten().to_numpy()
    )
    rare_prefix_sums = np.append(0, np.cumsum(is_rare))

    text_sizes = np.add.reduceat(line_sizes, offsets[:-1])
    short_texts = np.stack([offsets[:-1], offsets[1:]])[
        :, (text_sizes > 0) & (text_sizes < min_chars)
    ]
    spans = np.hstack([_find_shortest_spans(line_sizes, min_chars), short_texts])
    starts, ends = spans[:, np.argsort(spans[0], kind="stable")]
    is_valid = (text_indices[starts] == text_indices[ends - 1]) & (
        rare_prefix_sums[starts] == rare_prefix_sums[ends]
    )
    starts, ends = starts[is_valid], ends[is_valid]
    block_hashes = SpanHasher(line_hashes).between(starts, ends).view(np.int64)
    first, last = (
        (x - offsets[text_indices[starts]]).astype(np.int32) for x in (starts, ends - 1)
    )
    blocks = pa.StructArray.from_arrays(
        [block_hashes, first, last], ["block", "first", "last"]
    )
    return group_into_lists(text_indices[starts], blocks, len(hashes))


def _find_shortest_spans(sizes: np.ndarray, min_chars: int) -> np.ndarray:
    """Return bounds of the shortest spans of at least ``min_chars`` starting or ending at each line.

    Together they cover every longer span, and each is also minimal in any text that contains it.
    """
    prefix_sums = np.append(0, np.cumsum(sizes))
    indices = np.arange(len(sizes))
    ends = np.searchsorted(prefix_sums, prefix_sums[:-1] + min_chars)
    starts = np.searchsorted(prefix_sums, prefix_sums[1:] - min_chars, "right") - 1
    forward = np.stack([indices, ends])[:, ends <= len(sizes)]
    backward = np.stack([starts, indices + 1])[
        :, (starts >= 0) & (ends[starts] != indices + 1)
    ]
    return np.hstack([forward, backward])


def _trimmed_length(line: Column) -> Column:
    return length(btrim(line, lit(" \t\r")))


def _drop_lines(lines: Column, removed_indices: Column) -> Column:
    def select_remaining(all_lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(all_lines) - 1), removed_indices
        )
        return transform(remaining_indices, lambda index: all_lines[index])

    return let(lines, select_remaining)
