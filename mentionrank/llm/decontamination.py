"""Detect documents that contain an exact or approximate match of a benchmark item.

The benchmark is indexed in blocks of bounded size (``edit_search``, ``word_search``), and each task
probes the index with text windows as it scans its documents. The corpus is scanned once per block,
so a task keeps at most one block in memory. With a single block, the corpus is never shuffled.
"""

import math
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    concat,
    length,
    md5,
    size,
    unhex,
    xxhash64,
)

from mentionrank.functions.arrays import evaluate_once
from mentionrank.llm.edit_search import ItemIndex
from mentionrank.llm.frames import (
    bytes_or_empty,
    checkpoint_and_clean_shuffle,
    unused_column_name,
    join_lookup,
)
from mentionrank.llm.texts import Texts, group_into_lists, map_texts
from mentionrank.llm.word_search import WordIndex
from mentionrank.operators.ordering import running_aggregate
from mentionrank.session import materialize

# Per-item overhead: an item's keys use as much index space as the q-grams of this many bytes.
_BYTES_PER_ITEM = 150


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    edit_rate: float = 0.05,
    recall: float = 0.95,
    min_item_chars: int = 20,
    text_column: str = "text",
    output_column: str = "matches",
    block_bytes: int = 4_000_000,
    seed: int = 0,
    id_column: str = "doc_id",
    word_edits: int = 0,
) -> DataFrame:
    """Add or replace ``matches``: the ``(item_id, distance)`` of each benchmark item in the text.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Items and texts are lowercased, and
    each run of non-alphanumeric characters is collapsed to one space. An item matches if a passage
    is within ``edit_rate`` edits per character of it. Every match is verified, and exact matches
    starting at a word boundary are always found. ``recall`` is the fraction of matches found at the
    maximum edit distance.

    An item also matches, with no false negatives, if a passage differs by at most ``word_edits``
    word insertions, deletions or substitutions, provided that at most one word in five is edited
    and at least eight remain. Distances are always measured in characters.

    All input rows are returned. Matching uses only the text, and null or empty text has no matches.
    Ids only distinguish duplicate texts in the join key and may be null or duplicated. Items that
    are null or shorter than ``min_item_chars`` are not evidence of contamination and are ignored.
    Duplicate items count once. Items are indexed sequentially in blocks of about ``block_bytes``.
    """
    item_type = benchmark.schema["item_id"].dataType.simpleString()
    result_type = f"array<struct<item_id: {item_type}, distance: int>>"
    empty_array = array().cast(result_type)
    text = bytes_or_empty(text_column)
    join_key = unhex(concat(F.hex(xxhash64(id_column)), md5(text)))

    # Checkpoint the matches for every block except the last, which is searched in the final scan.
    stored_df = pending = None
    for block in _iter_benchmark_blocks(benchmark, block_bytes):
        item_ids, items = _prepare_benchmark_items(block, min_item_chars)
        if not items:
            continue
        if pending is not None:
            new_df = documents.select(
                join_key.alias("key"), evaluate_once(pending).alias("matches")
            )
            stored_df = _store_matches(stored_df, new_df, empty_array)
        indexes = ItemIndex(items, edit_rate, recall, seed), WordIndex(
            items, word_edits
        )
        pending = _search_matches(indexes, item_ids, text, result_type)

    last_matches = empty_array if pending is None else pending
    if stored_df is None:
        return documents.withColumn(output_column, evaluate_once(last_matches))

    def merge_matches(stored: Column) -> dict[str, Column]:
        return {
            output_column: evaluate_once(
                concat(coalesce(stored["matches"], empty_array), last_matches)
            )
        }

    return join_lookup(documents, stored_df, {"key": join_key}, merge_matches)


def decontaminate(documents: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop rows that match a benchmark item. ``options`` are passed to ``find_contamination``."""
    temp_column = unused_column_name(documents)
    annotated_df = find_contamination(
        documents, benchmark, output_column=temp_column, **options
    )
    return annotated_df.filter(size(temp_column) == 0).drop(temp_column)


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[pa.Table]:
    """Yield sorted, distinct items in blocks that exceed ``block_bytes`` by less than one item."""
    items_df = benchmark.select(
        "item_id", bytes_or_empty("text").alias("text")
    ).distinct()
    sizes_df = items_df.withColumn("end", length("text").cast("long") + _BYTES_PER_ITEM)
    offsets_df = materialize(
        running_aggregate(sizes_df, [], ["item_id", "text"], "end", F.sum)
    )
    total_bytes = offsets_df.agg(F.max("end")).first()[0] or 0
    for block_id in range(1, math.ceil(total_bytes / block_bytes) + 1):
        block_df = offsets_df.filter(ceil(col("end") / block_bytes) == block_id)
        yield block_df.toArrow().sort_by("end")


def _prepare_benchmark_items(
    block: pa.Table, min_item_chars: int
) -> tuple[pa.Array, list[str]]:
    """Return the ids and normalised texts of the items that meet the minimum length."""
    texts = Texts.folded(
        [x.decode(errors="replace") for x in block["text"].to_pylist()]
    )
    valid_indices = np.flatnonzero(np.diff(texts.offsets) > max(min_item_chars, 1))
    items = [
        texts.string(texts.offsets[i], texts.offsets[i + 1] - 1) for i in valid_indices
    ]
    return block["item_id"].take(valid_indices).combine_chunks(), items


def _store_matches(
    stored_df: DataFrame | None, new_df: DataFrame, empty_array: Column
) -> DataFrame:
    """Append new matches to the stored ones and checkpoint one row per key that has a match."""
    matches_df = new_df.filter(size("matches") > 0).dropDuplicates(["key"])
    if stored_df is not None:
        joined_df = stored_df.withColumnRenamed("matches", "earlier").join(
            matches_df, "key", "full"
        )
        match_arrays = [coalesce(name, empty_array) for name in ("earlier", "matches")]
        matches_df = joined_df.select("key", concat(*match_arrays).alias("matches"))
    return checkpoint_and_clean_shuffle(matches_df)


def _search_matches(
    indexes: tuple[ItemIndex, WordIndex],
    item_ids: pa.Array,
    text_bytes: Column,
    result_type: str,
) -> Column:
    def search(texts: list[str]) -> pa.Array:
        normalized = Texts.folded(texts)
        matches = sorted(
            match for index in indexes for match in index.search(normalized)
        )
        best_matches = [
            next(group) for _, group in groupby(matches, lambda match: match[:2])
        ]
        text_idx, item_idx, distance = np.array(best_matches, np.int32).reshape(-1, 3).T
        pairs = pa.StructArray.from_arrays(
            [item_ids.take(item_idx), distance], ["item_id", "distance"]
        )
        return group_into_lists(text_idx, pairs, len(texts))

    return map_texts(search, result_type, text_bytes, chunk_bytes=1 << 20)
