"""Sparse suffix sampling for exact detection of all repeated windows.

A window's *anchor* is its substring with the lowest hash (its minimizer; Roberts et al., 2004). It
depends only on the window's bytes, so identical windows have identical anchors at the same offset.
Many adjacent windows share an anchor and are represented by a single record. The record stores the
suffix from the anchor to the end of the last window, and its *lead*, the left context from the
start of the first window to the anchor. Two records share a window if and only if the common suffix
of their leads and the common prefix of their suffixes together cover a full window.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from mentionrank.llm.suffix_runs import common_prefix_lengths
from mentionrank.llm.texts import SpanHasher, concat_ranges, run_start_mask

_POSITION_MASK = np.uint64((1 << 24) - 1)


class Anchors(NamedTuple):
    """Anchors in a byte array, each with the span ``start .. end`` covered by its windows."""

    position: np.ndarray
    start: np.ndarray
    end: np.ndarray
    anchor_hash: np.ndarray
    stretch_hash: np.ndarray


@dataclass(frozen=True)
class SuffixScheme:
    """Selects and compares suffixes for windows of ``window`` bytes."""

    window: int

    @property
    def anchor(self) -> int:
        """Anchor length in bytes: short enough to yield few suffixes, long enough to be rare."""
        return max(1, self.window // 4)

    @property
    def reach(self) -> int:
        """Maximum lead length in bytes."""
        return self.window - self.anchor

    @property
    def record(self) -> np.dtype:
        """Record dtype, big-endian so that records sort as raw bytes. Leads are left-padded."""
        return np.dtype(
            [
                ("bucket", ">u4"),
                ("suffix", "u1", (self.window,)),
                ("size", ">u2"),
                ("lead", "u1", (self.reach,)),
                ("lead_size", ">u2"),
                ("document", ">u8"),
                ("position", ">u4"),
            ]
        )

    def anchors(self, data: np.ndarray, offsets: np.ndarray) -> Anchors:
        """Find the anchors in concatenated texts. Each text must be at least one window long."""
        hasher = SpanHasher(data)
        min_hashes = hasher.sliding(self.anchor)
        min_hashes &= ~_POSITION_MASK
        min_hashes |= np.arange(len(min_hashes), dtype=np.uint64)
        width = 1
        while step := min(width, self.reach + 1 - width):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            width += step
        minimizer_pos = (min_hashes & _POSITION_MASK).view(np.int64)
        minimizer_pos[offsets[1:-1, None] - np.arange(1, self.window)] = -1

        start = np.flatnonzero(run_start_mask(minimizer_pos))
        end = np.append(start[1:], len(minimizer_pos)) + self.window - 1
        is_valid = minimizer_pos[start] >= 0
        start, end = start[is_valid], end[is_valid]
        pos = minimizer_pos[start]
        anchor_hash = hasher.between(pos, pos + self.anchor)
        span_hash = hasher.between(start, end)
        return Anchors(pos, start, end, anchor_hash, span_hash)

    def records(self, data: np.ndarray, anchors: Anchors) -> np.ndarray:
        """Build one record per anchor with its suffix, lead and sizes. Other fields are zero."""
        padded = np.pad(data, (self.reach, self.window))
        context = sliding_window_view(padded, self.reach + self.window)[
            anchors.position
        ]
        size = (anchors.end - anchors.position).astype(np.int16)
        lead_size = (anchors.position - anchors.start).astype(np.int16)
        offsets = np.arange(-self.reach, self.window, dtype=np.int16)
        context *= (offsets >= -lead_size[:, None]) & (offsets < size[:, None])
        records = np.zeros(len(context), self.record)
        records["lead"], records["suffix"] = (
            context[:, : self.reach],
            context[:, self.reach :],
        )
        records["lead_size"], records["size"] = lead_size, size
        return records

    def single_windows(self, records: np.ndarray, num_buckets: int) -> np.ndarray:
        """Explode records into one record per window, bucketed by the hash of the full window."""
        lead_size = records["lead_size"].astype(int)
        counts = lead_size + records["size"] - self.window + 1
        parent = np.repeat(np.arange(len(records)), counts)
        shift = concat_ranges(-lead_size, counts)
        context = np.hstack([records["lead"], records["suffix"]])
        start = parent * context.shape[1] + self.reach + shift
        exploded = np.zeros(len(parent), self.record)
        exploded["bucket"] = (
            SpanHasher(context.ravel()).between(start, start + self.window)
            % num_buckets
        )
        exploded["suffix"] = sliding_window_view(context.ravel(), self.window)[start]
        exploded["size"] = self.window
        exploded["document"] = records["document"][parent]
        exploded["position"] = records["position"][parent] + shift
        return exploded

    def repeated_windows(
        self,
        lcp: np.ndarray,
        leads: np.ndarray,
        lead_size: np.ndarray,
        corpus_rank: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find the windows that also occur in a record with a lower ``corpus_rank``.

        Records must be sorted by suffix. Returns the indices of records with repeated windows, and
        the start and end offsets of each repeated span relative to the anchor.
        """
        num_records = len(lcp)
        reversed_leads = np.ascontiguousarray(leads[:, ::-1])
        lead_order = np.lexsort(
            (lead_size, reversed_leads.view(f"S{self.reach}")[:, 0])
        )
        lead_lcp = common_prefix_lengths(
            reversed_leads[lead_order], lead_size[lead_order]
        )
        lead_rank = np.argsort(lead_order)
        max_lcp = np.maximum(lcp, np.append(lcp[1:], 0))

        min_offset = np.full(num_records, self.reach)
        max_offset = np.full(num_records, -1)
        for offset in range(self.reach + 1):
            # Windows starting ``offset`` bytes before the anchor match if they share both intervals.
            candidates = np.flatnonzero(
                (lead_size >= offset) & (max_lcp >= self.window - offset)
            )
            if not len(candidates):
                continue
            suffix_interval = np.cumsum(lcp < self.window - offset)[candidates]
            lead_interval = np.cumsum(lead_lcp < offset)[lead_rank[candidates]]
            groups, group_ids = np.unique(
                suffix_interval << 32 | lead_interval, return_inverse=True
            )
            min_rank = np.full(len(groups), np.iinfo(corpus_rank.dtype).max)
            np.minimum.at(min_rank, group_ids, corpus_rank[candidates])
            duplicates = candidates[corpus_rank[candidates] > min_rank[group_ids]]
            min_offset[duplicates], max_offset[duplicates] = (
                np.minimum(min_offset[duplicates], offset),
                offset,
            )
        indices = np.flatnonzero(max_offset >= 0)
        return indices, -max_offset[indices], self.window - min_offset[indices]
