"""A bigram count prefilter for approximate sequence matching, with no false negatives.

An edit breaks at most two pairs of adjacent symbols (bigrams). For each sequence, the filter
indexes as many of its rarest pairs as the allowed edits could break, plus some extra, so at least
that extra number must occur near the start of any match. Pairs are counted per small group of
sequences, because with thousands of sequences almost any text contains many indexed pairs.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Collection, Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from leafleague.llm.batches import expand_ranges

_NUM_GROUPS = 256
_MAX_REQUIRED_PAIRS = 12
_MULTIPLE_ITEMS = -1


@dataclass(frozen=True)
class PairHits:
    """Occurrences of indexed pairs in a batch of texts.

    `firsts` and `lasts` bound the match start positions that each hit supports, offset by `length`
    symbols per group. `claims` packs each hit's text index and item index into one integer.
    """

    length: int
    sequences: int
    needed: int
    firsts: np.ndarray
    lasts: np.ndarray
    claims: np.ndarray

    def open_starts(self, matched: Collection[tuple[int, int]]) -> np.ndarray:
        """Return candidate start positions, ignoring hits for (text, item) already `matched`."""
        if self.needed < 1:
            return np.arange(self.length)
        return np.unique(self._grouped_starts(matched) % self.length)

    def open_groups(
        self, matched: Collection[tuple[int, int]]
    ) -> Iterator[tuple[range, np.ndarray]]:
        """Yield each group's sequence indices and candidate start positions, in order."""
        if self.needed < 1:
            yield range(self.sequences), np.arange(self.length)
            return
        groups, starts = np.divmod(
            np.unique(self._grouped_starts(matched)), self.length
        )
        for group, group_starts in group_by_label(groups, starts):
            yield range(group, self.sequences, _NUM_GROUPS), group_starts

    def _grouped_starts(self, matched: Collection[tuple[int, int]]) -> np.ndarray:
        is_unmatched = ~np.isin(
            self.claims, [text << 32 | item for text, item in matched]
        )
        firsts = np.sort(self.firsts[is_unmatched])[self.needed - 1 :]
        lasts = np.sort(self.lasts[is_unmatched])[: len(firsts)]
        _, starts = expand_ranges(firsts, np.maximum(firsts, lasts + 1))
        return starts


class PairPrefilter:
    """An index of the rarest pairs in each sequence.

    Each sequence belongs to an item and allows up to `edits(len(sequence))` edits.
    """

    def __init__(
        self,
        sequences: Sequence[np.ndarray],
        items: Sequence[int],
        edits: Callable[[int], int],
    ) -> None:
        lengths = set(map(len, sequences))
        self._sequences = len(sequences)
        self._needed = min(
            _MAX_REQUIRED_PAIRS, *(n - 1 - 2 * edits(n) for n in lengths)
        )
        self._reach = max(n - 1 + edits(n) for n in lengths)

        symbol_counts = Counter(np.concatenate(sequences).tolist())
        pair_index: dict[tuple[int, int], tuple[int, int]] = {}
        for i, (symbols, item) in enumerate(zip(sequences, items, strict=True)):
            frequencies = np.array(
                [symbol_counts[symbol] for symbol in symbols.tolist()]
            )
            rarest_first = _pairs(symbols)[
                np.argsort(frequencies[:-1] * frequencies[1:], kind="stable")
            ]
            pair_counts = Counter(
                rarest_first[: 2 * edits(len(symbols)) + self._needed].tolist()
            )
            for pair, count in pair_counts.items():
                max_count, prev_owner = pair_index.get(
                    (pair, i % _NUM_GROUPS), (0, item)
                )
                owner = item if prev_owner == item else _MULTIPLE_ITEMS
                pair_index[pair, i % _NUM_GROUPS] = max(max_count, count), owner
        entries = np.array(
            [(*key, *value) for key, value in sorted(pair_index.items())], np.int64
        )
        self._pairs, self._groups, self._most, self._items = entries.reshape(
            -1, 4
        ).T.copy()
        # A lookup table on the leading hash bits lets most pairs skip the binary search.
        self._unused_bits = 32 - (32 * len(entries) + 1).bit_length()
        self._may_be_named = np.zeros(2**32 >> self._unused_bits, bool)
        self._may_be_named[self._pairs >> self._unused_bits] = True

    def sightings(self, symbols: np.ndarray, offsets: np.ndarray) -> PairHits:
        """Find the indexed pairs in concatenated texts delimited by `offsets`."""
        pairs = _pairs(symbols)
        positions = np.flatnonzero(self._may_be_named.take(pairs >> self._unused_bits))
        entry_ranges = (
            self._pairs.searchsorted(pairs[positions], side)
            for side in ("left", "right")
        )
        hit_indices, entries = expand_ranges(*entry_ranges)
        entries, positions = np.divmod(
            np.sort(entries * len(symbols) + positions[hit_indices]), len(symbols)
        )

        # Cap a pair's count within a window at its highest indexed count for any one sequence.
        prev_hits = np.arange(len(entries)) - self._most[entries]
        exceeds_cap = (prev_hits >= 0) & (
            entries.take(prev_hits, mode="clip") == entries
        )
        prev_positions = np.where(
            exceeds_cap, positions.take(prev_hits, mode="clip"), -1
        )
        firsts = np.maximum(prev_positions, positions - self._reach) + 1

        group_offsets = self._groups[entries] * len(symbols)
        text_item_keys = (
            offsets.searchsorted(positions, "right") - 1
        ) << 32 | self._items[entries]
        return PairHits(
            len(symbols),
            self._sequences,
            self._needed,
            firsts + group_offsets,
            positions + group_offsets,
            text_item_keys,
        )


def group_by_label(
    labels: np.ndarray, values: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Iterate over each distinct label and its values. `labels` must be sorted."""
    unique_labels, starts = np.unique(labels, return_index=True)
    return zip(unique_labels.tolist(), np.split(values, starts)[1:], strict=True)


def _pairs(symbols: np.ndarray) -> np.ndarray:
    """Hash each pair of adjacent symbols. The symbols are already random 32-bit values."""
    return symbols[:-1] * 31 + symbols[1:]
