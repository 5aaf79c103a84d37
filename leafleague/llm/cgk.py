"""LSH index for finding passages within a small word-level edit distance of any indexed item.

The CGK embedding (Chakraborty, Goldenberg and Koucký, "Streaming algorithms for embedding and
computing edit distance in the low distance regime", 2016) is a random walk over a sequence. Each
step emits the current word, and a random bit derived from the step and the word decides whether to
advance. Walks misaligned by an edit tend to realign, so sequences with a small edit distance have
embeddings with a small Hamming distance. Bits sampled from a few positions form an LSH key.

A prefilter skips windows that provably cannot match. Windows whose key collides with an item's are
verified by exact edit distance. This finds all exact copies and most copies with scattered edits,
but walks rarely realign after a clause is inserted or deleted. Windows still unresolved after the
last walk therefore fall back to direct comparison with every item they could contain. There are no
false positives, and no false negatives within the tolerance.
"""

from __future__ import annotations

import itertools
import math
from collections import defaultdict
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from leafleague.llm.batches import (
    from_bytes,
    prefix_sums,
    split_words,
    expand_ranges,
    to_bytes,
)
from leafleague.llm.pair_screen import PairPrefilter, PairHits, group_by_label

# Each item uses the largest window size that does not exceed its length. Its first and last
# windows are both indexed. Each covers at least half of the item, so together they cover all of it.
WINDOW_WORDS = (1, 2, 4, 6, 8, 12, 16, 24, 32, 48)
# Walks rarely stay aligned beyond this length, so longer items are indexed in sections. By the
# pigeonhole principle, at least one section has no more than its proportional share of the edits.
SECTION_WORDS = 64
EXACT_BELOW_WORDS = 8

_SAMPLED_STEPS, _BITS_PER_STEP = 4, 13
_TRIALS = 1000
_WALKS_PER_ROUND = 8
_MAX_WALKS = 2048
_WINDOW_BATCH_SIZE = 1024
_UNKNOWN_WORD, _PAST_THE_END = 0, 1

_NON_ALNUM_TO_SPACE = bytes(
    b if b >= 0x80 or chr(b).isalnum() else ord(" ") for b in range(256)
)
# Scripts written without spaces are tokenized per character; other symbols are only delimiters.
_UNICODE_BOUNDARY_PATTERN = (
    r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}])|[^\x00-\x7f\pL\pM\pN]"
)


@dataclass(frozen=True)
class MatchTolerance:
    """Fuzzy match thresholds and the target recall of the LSH stage.

    A passage matches if its word-level edit distance is at most `edit_share` of the item's length.
    Items shorter than `EXACT_BELOW_WORDS` words must match exactly. Items shorter than `min_words`
    are indistinguishable from ordinary text and never match. `recall` is the target LSH recall for
    passages with the maximum number of edits at random positions. LSH misses are caught by direct
    comparison, so `recall` affects the cost but not which items are found.
    """

    edit_share: float = 0.25
    min_words: int = 4
    recall: float = 0.99
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 <= self.edit_share < 0.5 and 0 < self.recall < 1 and self.min_words >= 1
        ):
            raise ValueError(f"{self} is out of range.")

    def edits(self, num_words: int) -> int:
        """Return the maximum edit distance allowed for an item of `num_words` words."""
        return int(self.edit_share * num_words) if num_words >= EXACT_BELOW_WORDS else 0


class Match(NamedTuple):
    """The text index, item index and edit distance of a matched passage."""

    text: int
    item: int
    edits: int


class _Section(NamedTuple):
    item: int
    offset: int
    symbols: np.ndarray

    def part(self, start: int, width: int) -> _Section:
        """Return a slice of this section, with its offset relative to the item."""
        return _Section(
            self.item, self.offset + start, self.symbols[start : start + width]
        )


def normalize_words(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """Tokenize into lowercase alphanumeric words, returning them and each text's word offsets."""
    spaced = pc.replace_substring_regex(
        pc.utf8_lower(texts), _UNICODE_BOUNDARY_PATTERN, r" \1 "
    )
    data, offsets = to_bytes(spaced)
    words, text_ids = split_words(
        from_bytes(data.tobytes().translate(_NON_ALNUM_TO_SPACE), offsets)
    )
    return words, np.searchsorted(text_ids, np.arange(len(texts) + 1))


def substring_edit_distance(pattern: Sequence[int], text: Sequence[int]) -> int:
    """Return the minimum edit distance from `pattern` to any substring of `text` (Myers, 1999)."""
    match_masks = defaultdict(int)
    for position, symbol in enumerate(pattern):
        match_masks[symbol] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << len(pattern) - 1
    v_pos = full_mask
    v_neg = 0
    distance = len(pattern)
    min_distance = distance
    for symbol in text:
        eq_mask = match_masks.get(symbol, 0) | v_neg
        diag = ((eq_mask & v_pos) + v_pos ^ v_pos) | eq_mask
        h_pos = v_neg | ~(diag | v_pos)
        h_neg = v_pos & diag
        distance += bool(h_pos & high_bit) - bool(h_neg & high_bit)
        min_distance = min(min_distance, distance)
        v_pos = (h_neg << 1 | ~(diag | h_pos << 1)) & full_mask
        v_neg = diag & h_pos << 1 & full_mask
    return min_distance


class ItemIndex:
    """LSH index over a set of items, with one table per window size."""

    def __init__(self, items: pa.StringArray, tolerance: MatchTolerance) -> None:
        rng = np.random.default_rng(tolerance.seed)
        words, offsets = normalize_words(items)
        self._tolerance = tolerance
        self._vocabulary = words.unique()
        # Map each word to a unique random symbol. Out-of-vocabulary words all share one symbol.
        vocab_symbols = rng.choice(2**32 - 2, len(self._vocabulary), replace=False) + 2
        self._symbols = np.append(vocab_symbols, _UNKNOWN_WORD).astype(np.uint32)
        self._items = np.split(self._to_symbols(words), offsets[1:-1])

        by_width = defaultdict(list)
        for item_id, item in enumerate(self._items):
            if len(item) >= tolerance.min_words:
                section_offset = 0
                for symbols in np.array_split(
                    item, math.ceil(len(item) / SECTION_WORDS)
                ):
                    width = max(
                        width for width in WINDOW_WORDS if width <= len(symbols)
                    )
                    by_width[width].append(_Section(item_id, section_offset, symbols))
                    section_offset += len(symbols)
        self._tables = [
            _Table(*entry, tolerance, rng) for entry in sorted(by_width.items())
        ]

    def search(self, texts: pa.StringArray) -> list[Match]:
        """Find the items contained in each text, sorted by text index and item index."""
        words, offsets = normalize_words(texts)
        symbols = self._to_symbols(words)
        matches: dict[tuple[int, int], int] = {}
        for table in self._tables:
            pair_hits = table.screen.sightings(symbols, offsets)
            for embeddings in table.rounds:
                starts = pair_hits.open_starts(matches)
                if not len(starts):
                    break
                candidates = defaultdict(set)
                for start, section in table.collisions(
                    embeddings, symbols, offsets, starts
                ):
                    text_id = int(offsets.searchsorted(start, "right")) - 1
                    candidates[text_id, section.item].add(
                        start - section.offset - int(offsets[text_id])
                    )
                for text_id, item_id in candidates.keys() - matches.keys():
                    text = symbols[offsets[text_id] : offsets[text_id + 1]]
                    if (
                        edits := self._verify(
                            item_id, text, candidates[text_id, item_id]
                        )
                    ) is not None:
                        matches[text_id, item_id] = edits
            for text_id, item_id, starts in table.leftovers(
                pair_hits, offsets, list(matches)
            ):
                # LSH never misses an exact copy, so items that allow no edits need no fallback.
                if (text_id, item_id) not in matches and self._tolerance.edits(
                    len(self._items[item_id])
                ):
                    text = symbols[offsets[text_id] : offsets[text_id + 1]]
                    if (
                        edits := self._verify(item_id, text, starts.tolist())
                    ) is not None:
                        matches[text_id, item_id] = edits
        return [Match(*pair, edits) for pair, edits in sorted(matches.items())]

    def _verify(
        self, item_id: int, text: np.ndarray, starts: Collection[int]
    ) -> int | None:
        """Return the item's minimum edit distance near `starts`, or None if over the tolerance."""
        item = self._items[item_id].tolist()
        max_edits = self._tolerance.edits(len(item))
        spans = _covering_slices(
            sorted(starts), 2 * max_edits, len(item) + 2 * max_edits
        )
        edits = min(
            substring_edit_distance(item, text[span].tolist()) for span in spans
        )
        return edits if edits <= max_edits else None

    def _to_symbols(self, words: pa.StringArray) -> np.ndarray:
        return self._symbols[
            pc.index_in(words, self._vocabulary).fill_null(-1).to_numpy()
        ]


@dataclass(frozen=True)
class _CgkEmbeddings:
    """Independent CGK embeddings for one window width, each with its own sampled steps."""

    width: int
    numbers: np.ndarray
    coins: np.ndarray
    sampled: np.ndarray

    @classmethod
    def draw(cls, width: int, count: int, rng: np.random.Generator) -> _CgkEmbeddings:
        """Draw random walks of about two steps per word, sampling one step from each quarter."""
        stratum_size = math.ceil(2 * width / _SAMPLED_STEPS)
        step_offsets = rng.integers(stratum_size, size=(_SAMPLED_STEPS, 1, count))
        sample_mask = (step_offsets == np.arange(stratum_size)[:, None]).reshape(
            -1, count
        )
        hash_params = rng.integers(
            2**32, size=(len(sample_mask), 2, count, 1), dtype=np.uint32
        )
        return cls(width, np.arange(count), hash_params, sample_mask)

    def __len__(self) -> int:
        return len(self.numbers)

    def __getitem__(self, index: slice) -> _CgkEmbeddings:
        return _CgkEmbeddings(
            self.width,
            self.numbers[index],
            self.coins[:, :, index],
            self.sampled[:, index],
        )

    def windows(
        self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return one window of symbols per start, padded where it runs past its end."""
        positions = starts[:, None] + np.arange(self.width)
        in_bounds = positions < ends[:, None]
        return np.where(
            in_bounds, symbols.take(positions, mode="clip"), np.uint32(_PAST_THE_END)
        )

    def keys(self, windows: np.ndarray) -> np.ndarray:
        """Compute LSH keys, with one row per embedding and one column per window."""
        pad_width = [(0, 0), (0, len(self.coins) - self.width)]
        windows = np.pad(windows, pad_width, constant_values=_PAST_THE_END)
        cursors = np.tile(np.arange(len(windows)) * len(self.coins), (len(self), 1))
        keys = np.repeat(self.numbers[:, None], len(windows), axis=1)
        for (multiplier, increment), mask in zip(self.coins, self.sampled, strict=True):
            emitted = windows.take(cursors)
            keys[mask] = (
                keys[mask] << _BITS_PER_STEP | emitted[mask] % 2**_BITS_PER_STEP
            )
            cursors += (emitted * multiplier + increment) >> 31
        return keys

    def keys_of(self, sequences: Sequence[np.ndarray]) -> np.ndarray:
        """Compute keys for each sequence's first and last window, as two rows per embedding."""
        offsets = prefix_sums(np.array([len(seq) for seq in sequences]))
        seq_starts, seq_ends = offsets[:-1], offsets[1:]
        window_starts = np.append(
            seq_starts, np.maximum(seq_starts, seq_ends - self.width)
        )
        windows = self.windows(
            np.concatenate(sequences), window_starts, np.tile(seq_ends, 2)
        )
        return self.keys(windows).reshape(len(self), 2, -1)


class _Table:
    """LSH table for the sections that share a window width."""

    def __init__(
        self,
        width: int,
        sections: Sequence[_Section],
        tolerance: MatchTolerance,
        rng: np.random.Generator,
    ) -> None:
        sequences = [section.symbols for section in sections]
        embeddings = _calibrate_embeddings(width, sequences, tolerance, rng)
        keys = embeddings.keys_of(sequences).ravel()
        order = np.argsort(keys)
        self._sections = sections
        self._windows = [section.part(0, width) for section in sections]
        self._windows += [
            section.part(len(section.symbols) - width, width) for section in sections
        ]
        self._keys, self._owners = keys[order], (order % len(self._windows)).astype(
            np.int32
        )
        self.screen = PairPrefilter(
            sequences, [section.item for section in sections], tolerance.edits
        )
        # The first few embeddings find most matches, so start small and double the total each round.
        ends = [2**power for power in range(2, (len(embeddings) - 1).bit_length() + 1)]
        self.rounds = [
            embeddings[start:end] for start, end in itertools.pairwise([0, *ends])
        ]

    def collisions(
        self,
        embeddings: _CgkEmbeddings,
        symbols: np.ndarray,
        offsets: np.ndarray,
        starts: np.ndarray,
    ) -> Iterator[tuple[int, _Section]]:
        """Yield (query window start, indexed window) for each pair that shares an LSH key."""
        for batch_start in range(0, len(starts), _WINDOW_BATCH_SIZE):
            batch = starts[batch_start : batch_start + _WINDOW_BATCH_SIZE]
            windows = embeddings.windows(
                symbols, batch, offsets[offsets.searchsorted(batch, "right")]
            )
            for column, section in self._look_up(embeddings.keys(windows)):
                yield int(batch[column]), section

    def leftovers(
        self,
        pair_hits: PairHits,
        offsets: np.ndarray,
        matches: Collection[tuple[int, int]],
    ) -> Iterator[tuple[int, int, np.ndarray]]:
        """Yield (text index, item index, approximate starts) for unresolved prefilter candidates."""
        for section_ids, starts in pair_hits.open_groups(matches):
            for text_id, text_starts in group_by_label(
                offsets.searchsorted(starts, "right") - 1, starts
            ):
                for section in (
                    self._sections[section_id] for section_id in section_ids
                ):
                    yield text_id, section.item, text_starts - section.offset - offsets[
                        text_id
                    ]

    def _look_up(self, keys: np.ndarray) -> Iterator[tuple[int, _Section]]:
        """Yield each distinct (column index in `keys`, indexed window) pair that shares a key."""
        lower_bounds = self._keys.searchsorted(keys)
        hits = np.nonzero(self._keys.take(lower_bounds, mode="clip") == keys)
        hit_ids, entries = expand_ranges(
            lower_bounds[hits], self._keys.searchsorted(keys[hits], "right")
        )
        for pair in np.unique(
            hits[1][hit_ids] * len(self._windows) + self._owners[entries]
        ).tolist():
            column, window_id = divmod(pair, len(self._windows))
            yield column, self._windows[window_id]


def _calibrate_embeddings(
    width: int,
    sequences: Sequence[np.ndarray],
    tolerance: MatchTolerance,
    rng: np.random.Generator,
) -> _CgkEmbeddings:
    """Add embeddings until they reach the target recall on randomly edited samples."""
    originals = [
        sequences[index] for index in rng.integers(len(sequences), size=_TRIALS)
    ]
    edited = [
        _apply_random_edits(seq, tolerance.edits(len(seq)), rng) for seq in originals
    ]
    embeddings = _CgkEmbeddings.draw(width, _MAX_WALKS, rng)
    for count in range(_WALKS_PER_ROUND, _MAX_WALKS + 1, _WALKS_PER_ROUND):
        batch = embeddings[count - _WALKS_PER_ROUND : count]
        missed = (batch.keys_of(originals) != batch.keys_of(edited)).all(axis=(0, 1))
        # Require half the allowed miss rate, as a safety margin for sampling error.
        if missed.sum() <= (1 - tolerance.recall) / 2 * _TRIALS:
            return embeddings[:count]
        originals, edited = (
            list(itertools.compress(seqs, missed)) for seqs in (originals, edited)
        )
    raise ValueError(f"{_MAX_WALKS} repetitions are not enough for {tolerance}.")


def _apply_random_edits(
    symbols: np.ndarray, num_edits: int, rng: np.random.Generator
) -> np.ndarray:
    words = [[symbol] for symbol in symbols.tolist()]
    positions = rng.permutation(len(words))[:num_edits]
    for position, edit_type in zip(
        positions, rng.integers(3, size=num_edits), strict=True
    ):
        words[position] = ([], [_UNKNOWN_WORD], [_UNKNOWN_WORD, *words[position]])[
            edit_type
        ]
    return np.fromiter(itertools.chain.from_iterable(words), np.uint32)


def _covering_slices(
    positions: Sequence[int], before: int, after: int
) -> Iterator[slice]:
    """Pad each sorted position by `before` and `after`, merging overlaps into disjoint slices."""
    first = last = positions[0]
    for position in positions:
        if position - before > last + after:
            yield slice(max(first - before, 0), last + after)
            first = position
        last = position
    yield slice(max(first - before, 0), last + after)
