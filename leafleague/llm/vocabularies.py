"""Wrappers for public BPE tokenizers that split text at boundaries that preserve its tokenization.

BPE never merges across these boundaries, so the resulting *pre-tokens* can be encoded
independently. Most of them repeat, so `MemoizedFunction` caches the tokenizer library's results.
"""

from __future__ import annotations

import itertools
import json
import os
import re
import string
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from leafleague.llm.batches import from_bytes, iter_text_slices, to_bytes

# The cache is scanned once per slice of texts, so these slices are larger than usual.
TOKENIZER_SLICE_BYTES = 4 * 2**20
MEMO_BYTES = 16 * 2**20

_ENCODE_BYTES = 2**15
_SPACE = ord(" ")
_SPACE_MARK = "▁"
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ώЀ-ҁ]+")


def tokenizer_path(name: str) -> Path:
    """Return the path of a tokenizer file, resolving a bare file name against `$TOKENIZER_DIR`."""
    return (
        Path(name) if os.path.dirname(name) else Path(os.environ["TOKENIZER_DIR"], name)
    )


@dataclass(frozen=True)
class TokenizerFile:
    """The contents of a tokenizer file, serialized to the Spark tasks that load it."""

    suffix: str
    content: bytes

    @classmethod
    def read(cls, name: str) -> TokenizerFile:
        """Read a byte-level BPE `.json` or a SentencePiece BPE `.model`."""
        path = tokenizer_path(name)
        if path.suffix not in (".json", ".model"):
            raise ValueError(f"{name} is neither a .json nor a .model tokenizer.")
        return cls(path.suffix, path.read_bytes())

    def open(self) -> ByteLevelBpe | SentencePieceBpe:
        """Load the tokenizer. Raises ValueError if splitting texts could change their tokens."""
        return (ByteLevelBpe if self.suffix == ".json" else SentencePieceBpe)(
            self.content
        )


class ByteLevelBpe:
    """A `tokenizers` model that pre-tokenizes text into words, numbers, symbols and whitespace.

    There is always a boundary between an ASCII letter and a following ASCII non-letter, and before
    a space that is followed by a non-whitespace character.
    """

    def __init__(self, content: bytes) -> None:
        # Spark already runs one task on each core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._library = tokenizers.Tokenizer.from_buffer(content)
        self._library.no_padding()
        self._library.no_truncation()
        self.size = self._library.get_vocab_size()
        added_tokens = self._library.get_added_tokens_decoder().values()
        pre_tokenizer = self._library.pre_tokenizer
        config = json.loads(pre_tokenizer.__getstate__()) if pre_tokenizer else {}
        required_config = {
            "type": "ByteLevel",
            "add_prefix_space": False,
            "use_regex": True,
        }
        if (
            self._library.normalizer
            or not isinstance(self._library.model, tokenizers.models.BPE)
            or not required_config.items() <= config.items()
            or any(t.lstrip or t.rstrip or t.single_word for t in added_tokens)
            or any(
                " " in t.content or _PLAIN_WORD.fullmatch(t.content)
                for t in added_tokens
            )
        ):
            raise ValueError(
                "Only byte-level BPE without normalizer or added words is supported."
            )

        # `MemoizedFunction` handles caching, and the library's own cache would outlive the task.
        self._library.model._resize_cache(0)
        # The vocabulary maps printable bytes to themselves, and the rest to U+0100 and above.
        chars = sorted(tokenizers.pre_tokenizers.ByteLevel.alphabet())
        remapped_chars = (char for char in chars if ord(char) > 0xFF)
        self._alphabet = [
            chr(b) if chr(b) in chars else next(remapped_chars) for b in range(256)
        ]
        is_letter = np.isin(np.arange(256), list(string.ascii_letters.encode()))
        self._ends_word = np.outer(is_letter, ~is_letter & (np.arange(256) < 0x80))
        for token in added_tokens:
            for pair in itertools.pairwise(token.content.encode()):
                self._ends_word[pair] = False
        # Exclude control characters, the space, and the UTF-8 lead bytes of all other whitespace.
        self._is_solid = ~np.isin(
            np.arange(256), [*range(_SPACE + 1), 0xC2, 0xE1, 0xE2, 0xE3]
        )

    def split(self, texts: pa.StringArray) -> pa.ListArray:
        """Split each text into pre-tokens."""
        content, offsets = to_bytes(texts)
        prev_bytes, next_bytes = content[:-1], content[1:]
        is_boundary = np.zeros(len(content) + 1, bool)
        is_boundary[1:-1] = self._ends_word.ravel()[
            prev_bytes.astype(np.uint16) << 8 | next_bytes
        ]
        is_boundary[:-2] |= (prev_bytes == _SPACE) & self._is_solid[next_bytes]
        return _split_at_offsets(content, offsets, is_boundary)

    def encode(self, pre_tokens: list[str]) -> list[list[int]]:
        """Return the token IDs of each pre-token."""
        bpe = self._library.model.tokenize
        # Plain words skip the pre-tokenizer, which would take twice as long as their BPE merges.
        return [
            (
                [
                    token.id
                    for token in bpe(
                        text.encode().decode("latin-1").translate(self._alphabet)
                    )
                ]
                if _PLAIN_WORD.fullmatch(text)
                else self._library.encode(text, add_special_tokens=False).ids
            )
            for text in pre_tokens
        ]

    def strings(self) -> list[str]:
        """Return the decoded text of every vocabulary entry."""
        return self._library.decode_batch(
            [[token_id] for token_id in range(self.size)], False
        )


class SentencePieceBpe:
    """A `sentencepiece` model that applies no normalization other than prepending a space.

    If no vocabulary entry has a space after a non-space character, no merge crosses the start of
    a run of spaces.
    """

    def __init__(self, content: bytes) -> None:
        self._library = sentencepiece.SentencePieceProcessor(model_proto=content)
        self.size = self._library.vocab_size()
        # Any of SentencePiece's normalization rules would change this text.
        probe = " A  \ufb01\te\u0301\u00e9\u200b "
        if self._library.normalize(probe) != f" {probe}".replace(" ", _SPACE_MARK):
            raise ValueError(
                "Only SentencePiece models that do not normalize are supported."
            )
        pieces = self._library.id_to_piece(list(range(self.size)))
        self._entries = [piece.replace(_SPACE_MARK, " ") for piece in pieces]
        if any(" " in entry.lstrip(" ") for entry in self._entries):
            raise ValueError("The vocabulary has entries that span several words.")
        self._lone_space = [self._entries.index(" ")]

    def split(self, texts: pa.StringArray) -> pa.ListArray:
        """Split each text into pre-tokens."""
        prefixed = pc.binary_replace_slice(
            pc.replace_substring(texts, _SPACE_MARK, " "), 0, 0, " "
        )
        content, offsets = to_bytes(pc.if_else(pc.equal(texts, ""), texts, prefixed))
        is_space = content == _SPACE
        is_boundary = np.zeros(len(content) + 1, bool)
        is_boundary[1:-1] = ~is_space[:-1] & is_space[1:]
        return _split_at_offsets(content, offsets, is_boundary)

    def encode(self, pre_tokens: list[str]) -> list[list[int]]:
        """Return each pre-token's IDs. Its leading space is stripped, as the library re-adds it."""
        encoded = self._library.encode([text[1:] for text in pre_tokens], num_threads=1)
        return [ids or self._lone_space for ids in encoded]

    def strings(self) -> list[str]:
        """Return the text of every vocabulary entry that could be a pre-token."""
        return [entry for entry in self._entries if entry.startswith(" ")]


class MemoizedFunction:
    """Memoize a batch function of strings, caching results for about `MEMO_BYTES` of keys."""

    def __init__(
        self, func: Callable[[list[str]], list], result_type: pa.DataType
    ) -> None:
        self._compute = func
        self._known = pa.array([], pa.string())
        self._results = pa.array([], result_type)

    def __call__(self, strings: pa.StringArray) -> pa.Array:
        while self._known.nbytes > MEMO_BYTES:
            # Evict the newer half: keys are in order of first use, so common ones come early.
            half = len(self._known) // 2
            self._known, self._results = self._known[:half], self._results[:half]
        encoded = strings.dictionary_encode()
        # Look up the cached keys in the batch, not the reverse, to keep the hash table small.
        batch_indices = pc.index_in(self._known, encoded.dictionary)
        cache_indices = np.full(len(encoded.dictionary), -1)
        cache_indices[batch_indices.drop_null()] = np.flatnonzero(
            batch_indices.is_valid()
        )
        misses = encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(len(misses))
        new_results = [
            pa.array(self._compute(np.asarray(chunk).tolist()), self._results.type)
            for chunk in iter_text_slices(misses, _ENCODE_BYTES)
        ]
        self._known = pa.concat_arrays([self._known, misses])
        self._results = pa.concat_arrays([self._results, *new_results])
        return self._results.take(cache_indices).take(encoded.indices)


def _split_at_offsets(
    content: np.ndarray, offsets: np.ndarray, is_boundary: np.ndarray
) -> pa.ListArray:
    is_boundary[offsets] = True
    split_offsets = np.flatnonzero(is_boundary)
    list_offsets = np.searchsorted(split_offsets, offsets).astype(np.int32)
    return pa.ListArray.from_arrays(list_offsets, from_bytes(content, split_offsets))
