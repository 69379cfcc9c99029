"""Exact substring deduplication using a distributed merge sort of suffixes.

1. Each task selects the suffixes that cover all windows of its texts (``sparse_suffixes``) and
   sorts them in runs of bounded size. Duplicates within a run are resolved map-side, so even a
   passage with a billion copies is emitted only once per run.
2. Runs are split into buckets, front-coded and shuffled. Suffixes are bucketed by a hash of their
   first bytes, which co-locates candidate matches without sampling range boundaries. If there are
   more buckets than a run can fill, the exchange uses several levels, from coarse bucket ranges to
   individual buckets.
3. A loser tree merges each bucket's runs into its part of the suffix array and the LCP array
   (``suffix_runs``), which are used to find the repeated windows.

Hashes are only used to select and partition suffixes; windows are compared byte for byte.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    get,
    length,
    lit,
    make_valid_utf8,
    size,
    sort_array,
    struct,
    substring,
    when,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_schema

from mentionrank.functions.arrays import let
from mentionrank.functions.numbers import integer_divide
from mentionrank.llm.frames import (
    bytes_or_empty,
    select_with_id,
    checkpoint_and_clean_shuffle,
    join_lookup,
)
from mentionrank.llm.sparse_suffixes import SuffixScheme
from mentionrank.llm.suffix_exchange import (
    HOT_BUCKET,
    ROW_SCHEMA,
    SIGN_BIT,
    SPAN_SCHEMA,
    Exchange,
)
from mentionrank.llm.texts import chunk_by_size
from mentionrank.session import materialize

_SLICE_BYTES = 1 << 16
_SUFFIXES_PER_TASK = 2_000_000
_MAX_HOT_ANCHORS = 1_000_000


@dataclass(frozen=True)
class SortSettings:
    """Tuning parameters for the sort. They do not affect the result.

    A task sorts ``run_bytes`` at a time, splits a run into at most ``fan_out`` segments, and merges
    about ``bucket_suffixes`` suffixes at once. ``crowd`` is the approximate hot-key threshold: an
    anchor that occurs in more distinct contexts than this would skew its bucket, so its windows are
    distributed individually across all buckets.
    """

    run_bytes: int = 40 << 20
    fan_out: int = 16_384
    bucket_suffixes: int = 100_000
    crowd: int = 65_536


class _Chunk(NamedTuple):
    """Concatenated text slices, with each slice's document id and offset within that document."""

    data: np.ndarray
    offsets: np.ndarray
    documents: np.ndarray
    origins: np.ndarray


def remove_repeated_spans(
    documents: DataFrame,
    window: int = 100,
    id_column: str = "doc_id",
    text_column: str = "text",
    settings: SortSettings = SortSettings(),
) -> DataFrame:
    """Remove the byte spans found by ``find_repeated_spans`` from each text.

    Adds ``removed`` (the spans, as structs of ``start`` and ``end``), ``kept_bytes`` (the remaining
    bytes) and ``kept_text`` (those bytes decoded, with U+FFFD for any split character), replacing
    existing columns with those names. All rows are preserved, and null text is treated as empty.
    Nothing is removed from rows with a null id. Rows that share an id are treated as one document
    and have the same spans removed.
    """
    spans_df = find_repeated_spans(documents, window, id_column, text_column, settings)

    def build_output_columns(match: Column) -> dict[str, Column]:
        removed = coalesce(
            match["spans"], array().cast(spans_df.schema["spans"].dataType)
        )
        return {
            "removed": removed,
            "kept_bytes": _remove_spans(bytes_or_empty(text_column), removed),
        }

    cleaned_df = join_lookup(
        documents, spans_df, {"id": col(id_column)}, build_output_columns
    )
    return cleaned_df.withColumn(
        "kept_text", make_valid_utf8(col("kept_bytes").cast("string"))
    )


def find_repeated_spans(
    documents: DataFrame,
    window: int = 100,
    id_column: str = "doc_id",
    text_column: str = "text",
    settings: SortSettings = SortSettings(),
) -> DataFrame:
    """Return ``(id, spans)`` with the maximal UTF-8 byte spans covered by repeated windows.

    A window of ``window`` bytes is repeated if it also occurs in a document with a smaller id, or
    at an earlier offset in the same document. Documents with no repeated windows and rows with a
    null id are omitted.
    """
    if not 2 <= window <= 10_000:
        raise ValueError("window must be between 2 and 10,000 bytes")
    scheme = SuffixScheme(window)
    texts = select_with_id(documents, id_column, text=bytes_or_empty(text_column))
    repeats_df = _run_merge_sort(texts, scheme, settings)
    bounds = [sort_array(collect_list(name)).alias(name) for name in ("start", "end")]
    spans = _merge_spans(col("start"), col("end"))
    return checkpoint_and_clean_shuffle(
        repeats_df.groupBy("id").agg(*bounds).select("id", spans.alias("spans"))
    )


def _run_merge_sort(
    texts: DataFrame, scheme: SuffixScheme, settings: SortSettings
) -> DataFrame:
    """Run the merge sort and return the repeated spans, which may overlap."""
    num_suffixes, hot_anchors = _estimate_suffix_stats(texts, scheme, settings.crowd)
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_tasks = max(num_partitions, math.ceil(num_suffixes / _SUFFIXES_PER_TASK))
    buckets_per_task = num_suffixes // (num_tasks * settings.bucket_suffixes) + 1
    num_buckets = num_tasks * buckets_per_task
    depth = max(1, math.ceil(math.log(num_buckets, settings.fan_out)))
    fan_out = math.ceil(num_buckets ** (1 / depth))
    levels = [
        Exchange(scheme, num_buckets, fan_out**n, settings.run_bytes)
        for n in range(depth)
    ][::-1]

    def sort_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = _iter_chunks(batches, scheme.window)
        return levels[0].send(
            _build_suffix_records(chunk, scheme, num_buckets, hot_anchors)
            for chunk in chunks
        )

    def repartition_by_bucket(df: DataFrame) -> DataFrame:
        task_id = integer_divide(col("bucket"), buckets_per_task).cast("int")
        return df.withColumn("task", task_id).repartitionById(num_tasks, "task")

    row_schema = from_arrow_schema(ROW_SCHEMA)
    span_schema = from_arrow_schema(SPAN_SCHEMA)
    # Sort the input deterministically so that a retried task produces identical runs.
    runs_df = texts.sortWithinPartitions("id", "text").mapInArrow(
        sort_locally, row_schema
    )
    for level in levels[1:]:
        shuffled_df = (
            repartition_by_bucket(runs_df)
            .sortWithinPartitions(*ROW_SCHEMA.names)
            .drop("task")
        )
        runs_df = shuffled_df.mapInArrow(level.forward, row_schema)
    by_bucket = repartition_by_bucket(runs_df).groupBy("task", "bucket")
    return by_bucket.applyInArrow(lambda bucket: levels[-1].merge(bucket), span_schema)


def _estimate_suffix_stats(
    texts: DataFrame, scheme: SuffixScheme, crowd: int
) -> tuple[int, np.ndarray]:
    """Estimate the suffix count and hot anchors by sampling one in ``sample_interval`` spans."""
    sample_interval = max(1, crowd // 256)

    def sample_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(batches, scheme.window):
            anchors = scheme.anchors(chunk.data, chunk.offsets)
            hashes = np.stack([anchors.anchor_hash, anchors.stretch_hash]).view(
                np.int64
            )
            sample = np.unique(
                hashes[:, anchors.stretch_hash % sample_interval == 0], axis=1
            )
            yield pa.record_batch({"anchor": sample[0], "stretch": sample[1]})

    sample_df = materialize(
        texts.mapInArrow(sample_anchors, "anchor long, stretch long")
    )
    sample_size = sample_df.count()
    threshold = max(crowd / sample_interval, sample_size / _MAX_HOT_ANCHORS)
    hot_rows = (
        sample_df.distinct()
        .groupBy("anchor")
        .count()
        .where(col("count") > threshold)
        .collect()
    )
    hot_anchors = np.array([row.anchor for row in hot_rows], np.int64)
    return sample_size * sample_interval, np.sort(hot_anchors.view(np.uint64))


def _iter_chunks(batches: Iterable[pa.RecordBatch], window: int) -> Iterator[_Chunk]:
    """Yield chunks of text slices that overlap just enough to contain each window exactly once."""
    slices = (
        (text[offset : offset + _SLICE_BYTES + window - 1], doc_id, offset)
        for batch in batches
        for doc_id, text in zip(
            batch["id"].to_pylist(), (x.as_py() for x in batch["text"])
        )
        for offset in range(0, len(text) - window + 1, _SLICE_BYTES)
    )
    for chunk in chunk_by_size(slices, size=lambda text_slice: len(text_slice[0])):
        texts, doc_ids, doc_offsets = zip(*chunk)
        yield _Chunk(
            np.frombuffer(b"".join(texts), np.uint8),
            np.cumsum([0, *map(len, texts)]),
            np.array(doc_ids, np.int64).view(np.uint64) ^ SIGN_BIT,
            np.array(doc_offsets),
        )


def _build_suffix_records(
    chunk: _Chunk, scheme: SuffixScheme, num_buckets: int, hot_anchors: np.ndarray
) -> np.ndarray:
    anchors = scheme.anchors(chunk.data, chunk.offsets)
    slice_index = np.searchsorted(chunk.offsets, anchors.position, "right") - 1
    lower, upper = (
        np.searchsorted(hot_anchors, anchors.anchor_hash, x) for x in ("left", "right")
    )
    records = scheme.records(chunk.data, anchors)
    records["bucket"] = np.where(
        lower < upper, HOT_BUCKET, anchors.anchor_hash % num_buckets
    )
    records["document"] = chunk.documents[slice_index]
    records["position"] = (
        anchors.position - chunk.offsets[slice_index] + chunk.origins[slice_index]
    )
    return records


def _merge_spans(starts: Column, ends: Column) -> Column:
    """Merge overlapping or adjacent spans, given independently sorted start and end arrays."""
    merged_starts = F.filter(
        starts, lambda x, i: coalesce(x > get(ends, i - 1), lit(True))
    )
    merged_ends = F.filter(
        ends, lambda x, i: coalesce(x < get(starts, i + 1), lit(True))
    )
    return zip_with(
        merged_starts,
        merged_ends,
        lambda a, b: struct(a.alias("start"), b.alias("end")),
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    """Return the bytes of ``data`` outside ``spans``.

    ``array_join`` only accepts strings; the casts to string and back preserve all bytes.
    """

    def join_gaps(text_bytes: Column) -> Column:
        gaps = zip_with(
            array_prepend(spans["end"], 0),
            array_append(spans["start"], length(text_bytes)),
            lambda start, end: substring(text_bytes, start + 1, end - start).cast(
                "string"
            ),
        )
        return array_join(gaps, "").cast("binary")

    return when(size(spans) == 0, data).otherwise(let(data, join_gaps))
