"""Task-side logic of the distributed suffix sort: partition, forward and merge sorted runs.

Each shuffle row has a ``bucket`` and holds either a front-coded piece of a sorted run or a span
already identified as a duplicate.
"""

import math
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

from mentionrank.llm.sparse_suffixes import SuffixScheme
from mentionrank.llm.suffix_runs import (
    common_prefix_lengths,
    front_code,
    front_decode,
    merge_runs,
)
from mentionrank.llm.texts import chunk_by_size, run_start_mask, mix64

SPAN_SCHEMA = pa.schema({"id": pa.int64(), "start": pa.int32(), "end": pa.int32()})
PIECE_SCHEMA = pa.schema(
    {"headers": pa.binary(), "tails": pa.binary(), "leads": pa.binary()}
)
ROW_SCHEMA = pa.schema([pa.field("bucket", pa.int64()), *PIECE_SCHEMA, *SPAN_SCHEMA])

# Sentinel bucket for records whose windows must be sorted individually.
HOT_BUCKET = 0xFFFFFFFF
# Flipping the sign bit preserves the order of signed ids when they are sorted as unsigned.
SIGN_BIT = np.uint64(1 << 63)

_BATCH_BYTES = 1 << 16
_ENCODE_BATCH_SIZE = 4096
_HEADER_DTYPE = np.dtype(
    [
        ("lcp", "<i2"),
        ("bucket", "<u4"),
        ("size", "<i2"),
        ("lead_size", "<i2"),
        ("document", "<u8"),
        ("position", "<i4"),
    ]
)


@dataclass(frozen=True)
class Exchange:
    """One level of the shuffle, in which each piece covers a range of ``breadth`` buckets."""

    scheme: SuffixScheme
    buckets: int
    breadth: int
    run_bytes: int

    def send(self, records: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
        """Sort records into runs, keeping first occurrences and emitting duplicates as spans."""
        record_dtype = self.scheme.record
        record_size = record_dtype.itemsize
        key_size = record_dtype.fields["document"][1]
        for parts in chunk_by_size(records, self.run_bytes // record_size):
            raw_records = np.concatenate(
                [part.view(f"S{record_size}") for part in parts]
            )
            parts.clear()
            raw_records.sort()
            run = raw_records.view(record_dtype)
            is_first = run_start_mask(raw_records.getfield(f"S{key_size}"))
            duplicates = run[~is_first & run_start_mask(raw_records)]
            if len(duplicates):
                yield self._spans(duplicates)

            is_hot = run["bucket"] == HOT_BUCKET
            yield from self._pieces(run, np.flatnonzero(is_first & ~is_hot))
            hot_records = run[is_first & is_hot]
            step = math.ceil(_BATCH_BYTES / self.scheme.window)
            chunks = (
                hot_records[i : i + step] for i in range(0, len(hot_records), step)
            )
            yield from self.send(
                self.scheme.single_windows(chunk, self.buckets) for chunk in chunks
            )

    def forward(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Re-sort and repartition the previous level's pieces, passing spans through unchanged."""
        span_batches = []

        def decode_records() -> Iterator[np.ndarray]:
            for batch in batches:
                span_batches.append(batch.filter(batch["id"].is_valid()))
                pieces = _unpack_pieces(batch.select(PIECE_SCHEMA.names).drop_null())
                for chunk in chunk_by_size(
                    pieces, _ENCODE_BATCH_SIZE, lambda piece: len(piece[0])
                ):
                    headers, tails, leads = zip(*chunk)
                    yield self._decoded(
                        np.concatenate(headers), b"".join(tails), b"".join(leads)
                    )

        for batch in self.send(decode_records()):
            yield from [batch, *span_batches]
            span_batches.clear()
        yield from span_batches

    def merge(self, rows: pa.Table) -> pa.Table:
        """Merge one bucket's pieces and return its existing and newly detected duplicate spans."""
        spans = rows.select(SPAN_SCHEMA.names).drop_null()
        pieces = rows.select(PIECE_SCHEMA.names).drop_null()
        if not len(pieces):
            return spans
        headers, tails, leads = zip(*_unpack_pieces(pieces))
        runs = [
            front_decode(x, header["size"], header["lcp"])
            for x, header in zip(tails, headers)
        ]
        run_indices, lcps = map(np.array, merge_runs(runs))
        suffix_array = np.empty(len(run_indices), np.int64)
        suffix_array[np.argsort(run_indices, kind="stable")] = np.arange(
            len(run_indices)
        )

        shares_anchor = np.maximum(lcps, np.append(lcps[1:], 0)) >= self.scheme.anchor
        candidates, headers = suffix_array[shares_anchor], np.concatenate(headers)
        lead_bytes = np.frombuffer(
            b"".join([bytes(self.scheme.reach), *leads]), np.uint8
        )
        lead_ends, headers = (
            np.cumsum(headers["lead_size"])[candidates],
            headers[candidates],
        )
        leads = sliding_window_view(lead_bytes, self.scheme.reach)[lead_ends]
        leads *= self._in_lead(headers)
        return pa.concat_tables(
            [spans, self._repeats(headers, lcps[shares_anchor], leads)]
        )

    def _repeats(
        self, headers: np.ndarray, lcps: np.ndarray, leads: np.ndarray
    ) -> pa.Table:
        document = headers["document"]
        position = headers["position"]
        order = np.lexsort((position, document))
        rank = np.empty(len(order), np.int64)
        rank[order] = np.cumsum(
            run_start_mask(document[order]) | run_start_mask(position[order])
        )
        matches, start, end = self.scheme.repeated_windows(
            lcps, leads, headers["lead_size"], rank
        )
        ids = (document[matches] ^ SIGN_BIT).view(np.int64)
        return pa.table(
            [ids, position[matches] + start, position[matches] + end],
            schema=SPAN_SCHEMA,
        )

    def _spans(self, duplicates: np.ndarray) -> pa.RecordBatch:
        """Convert duplicate records to spans, merging overlapping or adjacent ones."""
        documents, doc_index = np.unique(
            duplicates["document"].astype(np.uint64), return_inverse=True
        )
        anchor = (doc_index << 32) + duplicates["position"]
        starts = np.sort(anchor - duplicates["lead_size"])
        ends = np.sort(anchor + duplicates["size"])
        has_gap = starts[1:] > ends[:-1]
        starts = starts[np.append(True, has_gap)]
        ends = ends[np.append(has_gap, True)]
        span_documents = documents[starts >> 32]
        return _to_record_batch(
            bucket=mix64(span_documents) % self.buckets,
            id=(span_documents ^ SIGN_BIT).view(np.int64),
            start=starts & 0xFFFFFFFF,
            end=ends & 0xFFFFFFFF,
        )

    def _pieces(self, run: np.ndarray, indices: np.ndarray) -> Iterator[pa.RecordBatch]:
        offsets = np.flatnonzero(
            run_start_mask(run["bucket"][indices] // self.breadth)
        ).tolist()
        for ranges in chunk_by_size(
            pairwise([*offsets, len(indices)]),
            _ENCODE_BATCH_SIZE,
            lambda x: x[1] - x[0],
        ):
            pieces = self._encoded(run[indices[ranges[0][0] : ranges[-1][1]]])
            yield _to_record_batch(**dict(zip(ROW_SCHEMA.names, zip(*pieces))))

    def _encoded(
        self, records: np.ndarray
    ) -> Iterator[tuple[int, bytes, bytes, bytes]]:
        """Encode one piece per bucket range, hashed to a bucket in that range to avoid skew."""
        headers = np.empty(len(records), _HEADER_DTYPE)
        for field in _HEADER_DTYPE.names[1:]:
            headers[field] = records[field]
        group = headers["bucket"] // self.breadth
        headers["lcp"] = common_prefix_lengths(
            records["suffix"], headers["size"]
        ) * ~run_start_mask(group)
        tails = front_code(records["suffix"], headers["size"], headers["lcp"])
        leads = records["lead"][self._in_lead(headers)].tobytes()

        offsets = np.append(np.flatnonzero(run_start_mask(group)), len(records))
        tail_offsets = np.append(0, np.cumsum(headers["size"] - headers["lcp"]))[
            offsets
        ]
        lead_offsets = np.append(0, np.cumsum(headers["lead_size"]))[offsets]
        slices = (
            [slice(*x) for x in pairwise(bounds.tolist())]
            for bounds in (offsets, tail_offsets, lead_offsets)
        )
        # Store headers by byte plane: most planes are nearly constant and compress well.
        planes = headers.view(np.uint8).reshape(len(records), -1).T
        compress = zstandard.ZstdCompressor(1).compress
        for row_slice, tail_slice, lead_slice in zip(*slices):
            parts = planes[:, row_slice].tobytes(), tails[tail_slice], leads[lead_slice]
            bucket = int(group[row_slice.start]) * self.breadth
            bucket += zlib.crc32(parts[0]) % min(self.breadth, self.buckets - bucket)
            yield bucket, *map(compress, parts)

    def _decoded(self, headers: np.ndarray, tails: bytes, leads: bytes) -> np.ndarray:
        records = np.zeros(len(headers), self.scheme.record)
        window = self.scheme.window
        for field in _HEADER_DTYPE.names[1:]:
            records[field] = headers[field]
        suffixes = front_decode(tails, headers["size"], headers["lcp"])
        padded = np.array([suffix for suffix, _ in suffixes], f"S{window}")
        records["suffix"] = padded.view(np.uint8).reshape(-1, window)
        records["lead"][self._in_lead(headers)] = np.frombuffer(leads, np.uint8)
        return records

    def _in_lead(self, headers: np.ndarray) -> np.ndarray:
        return (
            np.arange(self.scheme.reach, 0, -1, dtype=np.int16)
            <= headers["lead_size"][:, None]
        )


def _to_record_batch(**columns) -> pa.RecordBatch:
    nulls = [None] * len(columns["bucket"])
    return pa.record_batch(
        [columns.get(name, nulls) for name in ROW_SCHEMA.names], schema=ROW_SCHEMA
    )


def _unpack_pieces(
    pieces: pa.Table | pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, bytes, bytes]]:
    decompress = zstandard.ZstdDecompressor().decompress
    for piece in zip(*pieces.columns):
        planes, tails, leads = (decompress(part.as_py()) for part in piece)
        headers = (
            np.frombuffer(planes, np.uint8)
            .reshape(_HEADER_DTYPE.itemsize, -1)
            .T.ravel()
        )
        yield headers.view(_HEADER_DTYPE), tails, leads
