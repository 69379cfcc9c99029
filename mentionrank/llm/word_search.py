"""Find passages within a few word-level edits of the indexed items, regardless of word length.

An item that allows k word insertions, deletions or substitutions is split into k + 1 segments, at
least one of which must match exactly. Every occurrence of a segment prefix in a text is verified by
exact edit distance over the surrounding words, so there are no false negatives.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np

from mentionrank.llm.edit_search import (
    HashMembershipFilter,
    Match,
    substring_edit_distance,
)
from mentionrank.llm.texts import SpanHasher, Texts

# A near-duplicate has at most one edit per five words, and at least eight unchanged words.
_WORDS_PER_EDIT = 5
_MIN_INTACT_WORDS = 8
# Segments are indexed by the longest of these prefix lengths that fits. Each length adds a pass.
_NGRAM_SIZES = (3, 5, 8)


class WordIndex:
    """An index of segment prefixes for a bounded number of normalised items."""

    def __init__(self, items: Sequence[str], word_edits: int):
        self.items = list(items)
        word_counts = [len(item.split()) for item in items]
        self.allowed = [
            min(word_edits, n // _WORDS_PER_EDIT, n - _MIN_INTACT_WORDS)
            for n in word_counts
        ]
        texts = Texts.of(self.items)
        hasher = _build_word_hasher(texts, *texts.words())
        ngram_hashes = {width: hasher.sliding(width) for width in _NGRAM_SIZES}

        self._pieces: dict[int, dict[int, list[tuple[int, int]]]] = defaultdict(dict)
        word_offsets = np.cumsum([0, *word_counts])
        for item_idx, (start, count, max_edits) in enumerate(
            zip(word_offsets, word_counts, self.allowed)
        ):
            if max_edits > 0:
                segment_length = count // (max_edits + 1)
                width = max(width for width in _NGRAM_SIZES if width <= segment_length)
                for offset in range(
                    0, segment_length * (max_edits + 1), segment_length
                ):
                    key = int(ngram_hashes[width][start + offset])
                    self._pieces[width].setdefault(key, []).append((item_idx, offset))
        self._known = {
            width: HashMembershipFilter(np.fromiter(keys, np.uint64))
            for width, keys in self._pieces.items()
        }

    def search(self, texts: Texts) -> Iterator[Match]:
        """Yield each match in the normalised texts, with its character-level edit distance."""
        if not self._pieces:
            return
        starts, ends = texts.words()
        word_offsets = np.searchsorted(starts, texts.offsets)
        for text_idx, item_idx, start in self._candidates(
            _build_word_hasher(texts, starts, ends), word_offsets
        ):
            words = self.items[item_idx].split()
            max_edits = self.allowed[item_idx]
            low = max(start - max_edits, word_offsets[text_idx])
            high = min(start + len(words) + max_edits, word_offsets[text_idx + 1])
            passage = texts.string(starts[low], ends[high - 1])
            if substring_edit_distance(words, passage.split()) <= max_edits:
                yield Match(
                    text_idx,
                    item_idx,
                    substring_edit_distance(self.items[item_idx], passage),
                )

    def _candidates(
        self, hasher: SpanHasher, word_offsets: np.ndarray
    ) -> set[tuple[int, int, int]]:
        """Return (text index, item index, implied start word) for each segment prefix match."""
        candidates = set()
        for width, segments in self._pieces.items():
            keys = hasher.sliding(width)
            positions = np.flatnonzero(self._known[width].may_hold(keys))
            text_indices = np.searchsorted(word_offsets, positions, "right") - 1
            for text_idx, pos, key in zip(
                text_indices.tolist(), positions.tolist(), keys[positions].tolist()
            ):
                for item_idx, offset in segments.get(key, ()):
                    candidates.add((text_idx, item_idx, pos - offset))
        return candidates


def _build_word_hasher(
    texts: Texts, starts: np.ndarray, ends: np.ndarray
) -> SpanHasher:
    return SpanHasher(SpanHasher(texts.points).between(starts, ends))
