"""Approximate substring search under edit distance, using CGK embedding and bit-sampling LSH.

The embedding (Chakraborty, Goldenberg and Koucky, STOC 2016) is a random walk over a string: each
step emits the current symbol, then advances if the random bit for that step and symbol is set.
Walks over similar strings diverge at an edit and soon resynchronize, so a small edit distance maps
to a small Hamming distance. An LSH key samples a few positions of the embedding, and text windows
that share a key with an indexed item are verified by exact edit distance.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np

from mentionrank.llm.texts import SPACE, SpanHasher, Texts, concat_ranges, mix64

_SAMPLED_SYMBOLS = 8
_KEYS_PER_WALK = 8
_MAX_WALKS = 256
_WALK_BATCH_SIZE = 8
_WINDOW_BATCH_SIZE = 512
_RECALL_TRIALS = 400
# Ratio between window sizes, so a window covers at least 5/6 of each item it is compared with.
_WINDOW_GROWTH_FACTOR = 1.2
# Walks diverge permanently on longer strings, so longer items are indexed in sections.
_SECTION_LENGTH = 400
# Scripts from this code point on do not use spaces, so a match may start at any character.
_CJK_START_CODE_POINT = 0x2E80


class Match(NamedTuple):
    """A text index, an item index and their minimum edit distance."""

    text: int
    item: int
    distance: int


class _WindowConfig(NamedTuple):
    """A window length, the walk steps its keys sample, and the minimum q-gram count for a match."""

    length: int
    samples: np.ndarray
    least_grams: int


class _Windows(NamedTuple):
    """Window start offsets, the end offsets of their texts, and a mask of applicable sizes."""

    starts: np.ndarray
    ends: np.ndarray
    fits: np.ndarray

    def pick(self, selector: np.ndarray | slice) -> "_Windows":
        return _Windows(*(column[selector] for column in self))


class ItemIndex:
    """An LSH index over a bounded number of normalized items.

    Walks are added until, for every window size, a ``recall`` fraction of trial copies with the
    maximum number of random edits collide with their original. Exact copies always collide.
    """

    def __init__(
        self, items: Sequence[str], edit_rate: float, recall: float, seed: int
    ):
        self.items = list(items)
        self.allowed = [int(edit_rate * len(item)) for item in items]
        spans = [
            (n, *span) for n, item in enumerate(items) for span in _split_sections(item)
        ]
        self._section_item, self._section_start, ends = np.array(spans).T
        sections = [items[n][start:end] for n, start, end in spans]
        exponents = np.floor(
            np.log(ends - self._section_start) / math.log(_WINDOW_GROWTH_FACTOR)
        )
        lengths, size_ids = np.unique(
            np.ceil(_WINDOW_GROWTH_FACTOR**exponents).astype(int), return_inverse=True
        )
        by_size = [
            [sections[i] for i in np.flatnonzero(size_ids == n)]
            for n in range(len(lengths))
        ]

        self._gram = min(16, max(1, int(0.6 / max(edit_rate, 0.01) + 1e-9)))
        rng = np.random.default_rng(seed)
        self._sizes = []
        for length, group in zip(lengths.tolist(), by_size):
            samples = rng.integers(
                2 * length, size=(_MAX_WALKS, _KEYS_PER_WALK, _SAMPLED_SYMBOLS)
            )
            max_edits = int(edit_rate * max(map(len, group)))
            self._sizes.append(
                _WindowConfig(
                    length, samples, length + 1 - self._gram * (max_edits + 1)
                )
            )
        self._coins: list[np.ndarray] = []
        for size_id, group in enumerate(by_size):
            self._reach_recall(size_id, group, edit_rate, recall, rng)

        texts = Texts.of(sections)
        size_mask = size_ids[:, None] == np.arange(len(self._sizes))
        key_batches = list(
            self._all_keys(
                texts, _Windows(texts.offsets[:-1], texts.offsets[1:], size_mask)
            )
        )
        keys = np.concatenate([keys.ravel() for keys, _ in key_batches])
        section_ids = np.concatenate(
            [np.tile(window_ids, len(keys)) for keys, window_ids in key_batches]
        )
        order = np.argsort(keys)
        self._keys = keys[order]
        self._key_sections = section_ids[order].astype(np.int32)
        self._known_keys = HashMembershipFilter(keys)
        self._known_grams = HashMembershipFilter(
            SpanHasher(texts.points).sliding(self._gram)
        )

    @property
    def walks(self) -> int:
        return len(self._coins) * _WALK_BATCH_SIZE

    def search(self, texts: Texts, screen: bool = True) -> Iterator[Match]:
        """Yield verified matches in normalized texts, ordered by text and item.

        A window of every size starts at every word. With ``screen``, windows that share too few
        q-grams with the items are filtered out before embedding. This is safe because one edit
        changes at most q q-grams.
        """
        is_start = texts.points >= _CJK_START_CODE_POINT
        is_start[:1] = True
        is_start[1:] |= texts.points[:-1] == SPACE
        starts = np.flatnonzero(is_start)
        ends = texts.offsets[texts.owners(starts) + 1]
        if screen:
            windows = self._screen(texts, starts, ends)
        else:
            windows = _Windows(
                starts, ends, np.ones((len(starts), len(self._sizes)), bool)
            )

        collisions = set()
        for keys, window_ids in self._all_keys(texts, windows):
            candidates = np.nonzero(self._known_keys.may_hold(keys))
            left, right = (
                np.searchsorted(self._keys, keys[candidates], side)
                for side in ("left", "right")
            )
            section_ids = self._key_sections[concat_ranges(left, right - left)]
            hit_starts = windows.starts[
                np.repeat(window_ids[candidates[1]], right - left)
            ]
            text = np.searchsorted(texts.offsets, hit_starts, "right") - 1
            hit_columns = (
                text,
                self._section_item[section_ids],
                hit_starts - self._section_start[section_ids],
            )
            collisions.update(zip(*(column.tolist() for column in hit_columns)))

        for (text, item), hits in groupby(sorted(collisions), lambda hit: hit[:2]):
            regions = _merge_candidate_regions(
                [hit[2] for hit in hits], len(self.items[item])
            )
            text_start, text_end = texts.offsets[text : text + 2]
            passages = {
                texts.string(max(a, text_start), min(b, text_end)) for a, b in regions
            }
            distance = min(
                substring_edit_distance(self.items[item], passage)
                for passage in passages
            )
            if distance <= self.allowed[item]:
                yield Match(text, item, distance)

    def _screen(self, texts: Texts, starts: np.ndarray, ends: np.ndarray) -> _Windows:
        is_known = self._known_grams.may_hold(
            SpanHasher(texts.points).sliding(self._gram)
        )
        prefix_sums = np.zeros(len(is_known) + 1, np.int32)
        np.cumsum(is_known, out=prefix_sums[1:])

        def count_known_grams(start: np.ndarray, end: np.ndarray, length) -> np.ndarray:
            stop = np.maximum(np.minimum(start + length, end) - self._gram + 1, start)
            return prefix_sums.take(stop, mode="clip") - prefix_sums.take(
                start, mode="clip"
            )

        lengths, _, min_grams = zip(*self._sizes)
        is_candidate = count_known_grams(starts, ends, max(lengths)) >= min(min_grams)
        starts = starts[is_candidate]
        ends = ends[is_candidate]
        size_mask = (
            count_known_grams(starts[:, None], ends[:, None], lengths) >= min_grams
        )
        return _Windows(starts, ends, size_mask).pick(size_mask.any(axis=1))

    def _all_keys(
        self, texts: Texts, windows: _Windows
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield key matrices with one column per window, along with the window indices."""
        if not len(windows.starts):
            return
        symbols = _encode_symbols(texts)
        for offset in range(0, len(windows.starts), _WINDOW_BATCH_SIZE):
            window_batch = windows.pick(slice(offset, offset + _WINDOW_BATCH_SIZE))
            for walk_batch in range(len(self._coins)):
                for keys, window_ids in self._keys_of(
                    walk_batch, symbols, window_batch
                ):
                    yield keys, window_ids + offset

    def _keys_of(
        self, walk_batch: int, symbols: np.ndarray, windows: _Windows
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield keys for one batch of walks. Walks never look ahead, so all sizes share them."""
        starts, ends, size_mask = windows
        size_ids = np.flatnonzero(size_mask.any(axis=0))
        num_steps = 2 * self._sizes[size_ids[-1]].length
        embedding, offsets = compute_random_walks(
            symbols, starts, self._coins[walk_batch][:num_steps]
        )
        walk_ids = np.arange(_WALK_BATCH_SIZE)
        for size_id in size_ids:
            config = self._sizes[size_id]
            window_ids = np.flatnonzero(size_mask[:, size_id])
            positions = (
                config.samples[walk_batch * _WALK_BATCH_SIZE + walk_ids],
                walk_ids[:, None, None],
            )
            in_window = offsets[positions] < np.minimum(
                config.length, ends - starts
            ).astype(np.int16)
            sampled = np.ascontiguousarray(
                (embedding[positions] * in_window).swapaxes(2, 3)
            )
            keys = (
                sampled.view(np.uint64)
                .reshape(-1, len(starts))
                .take(window_ids, axis=1)
            )
            table_ids = np.arange(len(keys)) + len(keys) * (
                walk_batch * len(self._sizes) + size_id
            )
            yield mix64(keys + mix64(table_ids.astype(np.uint64))[:, None]), window_ids

    def _reach_recall(
        self, size_id: int, sections: list[str], edit_rate: float, recall: float, rng
    ) -> None:
        """Add walks until edited copies of one window size's sections reach the target recall."""
        originals = [
            sections[i] for i in rng.integers(len(sections), size=_RECALL_TRIALS)
        ]
        missed = [
            (x, apply_random_edits(x, int(edit_rate * len(x)), rng)) for x in originals
        ]
        # Leave a margin of two standard errors so the recall generalizes beyond these trials.
        max_misses = (1 - recall) * _RECALL_TRIALS - 2 * math.sqrt(
            recall * (1 - recall) * _RECALL_TRIALS
        )
        for walk_batch in range(_MAX_WALKS // _WALK_BATCH_SIZE):
            if walk_batch == len(self._coins):
                shape = (2 * self._sizes[-1].length, _WALK_BATCH_SIZE, 256)
                self._coins.append(rng.integers(2, size=shape, dtype=np.uint8))
            texts = Texts.of([text for pair in missed for text in pair])
            size_mask = np.tile(np.arange(len(self._sizes)) == size_id, (len(texts), 1))
            windows = _Windows(texts.offsets[:-1], texts.offsets[1:], size_mask)
            [(keys, _)] = self._keys_of(walk_batch, _encode_symbols(texts), windows)
            collided = (keys[:, ::2] == keys[:, 1::2]).any(axis=0)
            missed = [pair for pair, found in zip(missed, collided) if not found]
            if len(missed) <= max(max_misses, 0):
                return
        raise ValueError(
            f"{_MAX_WALKS} walks do not reach this recall at this edit rate"
        )


class HashMembershipFilter:
    """An approximate hash set with a false positive rate of about 2% and no false negatives."""

    def __init__(self, hashes: np.ndarray):
        bits = min((50 * len(hashes) + 1).bit_length(), 25)
        self._shift = 64 - bits
        self._flags = np.zeros(1 << bits, bool)
        self._flags[hashes >> self._shift] = True

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        return self._flags.take((hashes >> self._shift).view(np.int64))


def compute_random_walks(
    symbols: np.ndarray, starts: np.ndarray, random_bits: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the emitted symbols and their offsets from the start, indexed by step, walk and start.

    ``random_bits`` is indexed by step, walk and symbol.
    """
    num_steps, num_walks, alphabet_size = random_bits.shape
    embedding = np.empty((num_steps, num_walks, len(starts)), np.uint8)
    offsets = np.zeros((num_steps + 1, num_walks, len(starts)), np.int16)
    positions = np.tile(starts, (num_walks, 1))
    row_starts = np.arange(num_walks)[:, None] * alphabet_size
    for step, step_bits in enumerate(random_bits):
        moves = step_bits.take(
            symbols.take(positions, out=embedding[step], mode="clip") + row_starts
        )
        np.add(offsets[step], moves, out=offsets[step + 1])
        positions += moves
    return embedding, offsets


def substring_edit_distance(pattern: Sequence[str], text: Sequence[str]) -> int:
    """Return the minimum edit distance from ``pattern`` to a substring of ``text`` (Myers, JACM 1999)."""
    if isinstance(text, str) and pattern in text:
        return 0
    char_masks: dict[str, int] = {}
    for position, character in enumerate(pattern):
        char_masks[character] = char_masks.get(character, 0) | 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_bit = len(pattern) - 1
    # Bit i marks a vertical delta of +1 or -1 at row i in the current column of the DP table.
    v_pos, v_neg = full_mask, 0
    distance = min_distance = len(pattern)
    for character in text:
        match_mask = char_masks.get(character, 0)
        diag_zero = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask | v_neg
        h_pos = (v_neg | ~(diag_zero | v_pos)) & full_mask
        h_neg = v_pos & diag_zero
        distance += (h_pos >> last_bit) - (h_neg >> last_bit)
        min_distance = min(min_distance, distance)
        v_pos = (h_neg << 1 | ~(diag_zero | h_pos << 1)) & full_mask
        v_neg = h_pos << 1 & diag_zero & full_mask
    return min_distance


def apply_random_edits(text: str, num_edits: int, rng: np.random.Generator) -> str:
    """Apply random insertions, deletions and substitutions, drawing characters from ``text``."""
    for position_draw, op_draw, char_draw in rng.random((num_edits, 3)):
        position = int(position_draw * len(text))
        character = text[int(char_draw * len(text))]
        text = (
            text[:position]
            + (character if op_draw < 2 / 3 else "")
            + text[position + (op_draw >= 1 / 3) :]
        )
    return text


def _encode_symbols(texts: Texts) -> np.ndarray:
    """Map code points to 1..251, reserving 0 for padding past the end of a window."""
    return (texts.points % 251 + 1).astype(np.uint8)


def _split_sections(item: str) -> Iterator[tuple[int, int]]:
    """Split an item into spans of roughly equal length, at word boundaries where possible.

    At least one span contains no more than its proportional share of the item's edits.
    """
    num_sections = math.ceil(len(item) / _SECTION_LENGTH)
    targets = (len(item) * n // num_sections for n in range(1, num_sections))
    boundaries = (
        item.rfind(" ", target - _SECTION_LENGTH // 8, target) + 1 or target
        for target in targets
    )
    return pairwise([0, *boundaries, len(item)])


def _merge_candidate_regions(starts: list[int], length: int) -> list[list[int]]:
    """Build a padded range for an item at each of the sorted ``starts`` and merge overlaps."""
    regions: list[list[int]] = []
    for start in starts:
        low = start - length // 4
        high = start + length + length // 4
        if regions and low <= regions[-1][1]:
            regions[-1][1] = high
        else:
            regions.append([low, high])
    return regions
