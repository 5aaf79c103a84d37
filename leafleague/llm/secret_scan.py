"""Secret detection using regexes for known formats and a characters-per-token heuristic.

A BPE vocabulary encodes words and names as long tokens, but splits a random string into tokens of
one or two characters. A low characters-per-token ratio therefore detects keys that no known pattern
matches. Digests and identifiers can look equally random without being secret, so they are excluded
first.

Symbols and abbreviations also tokenize poorly. A string that is shorter than 20 characters, or has
symbols outside the base64 alphabet, must therefore also mix case or digits in a way that words do
not. If it has symbols or is under 16 characters, a stricter ratio applies. Candidates are runs of
printable ASCII. Strings under 8 characters are indistinguishable from ordinary text and are only
detected by a known pattern.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, concat_ws, expr, sha2, transform

from leafleague.llm.batches import map_texts
from leafleague.llm.tables import read_texts
from leafleague.llm.vocabularies import tokenizer_path
from leafleague.sources.tables import SourceLike

VOCABULARY = "byte_bpe_50k.tiktoken"
MAX_CHARS_PER_TOKEN = 1.8

# Secret kind -> (regex, minimum length of its `value` group). Shorter matches are dropped.
KNOWN_SECRET_PATTERNS = {
    "assign": (
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?"""
        r"(?P<value>[A-Za-z0-9+/_.=-]+)",
        6,
    ),
    "access": (r"(?P<value>AKIA[A-Z0-9]{16,})", 20),
    "hex": (r"(?P<value>[0-9a-f]{24,})", 24),
}
RANDOM_KIND = "random"

# The pre-tokenization regex that tiktoken vocabularies apply before BPE merges.
_PRE_TOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CANDIDATE_PATTERN = r"[A-Za-z0-9+/_-]{20,}={0,2}"
_LONG_PART = re.compile(r"[A-Za-z0-9+]{20,}={0,2}")
_NON_SECRET_PATTERN = re.compile(
    r"""
      (?:0x)?(?:[0-9a-f]{8}){4,16} | (?:[0-9A-F]{8}){4,16}           # MD5 to SHA-512
    | (?:.*[/_-])?[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){4}[0-9a-fA-F]{8}(?:/.*)?   # UUIDs
    | [0-7][0-9A-HJKMNP-TV-Z]{25}                                    # ULIDs
    | [0-9TZ+/_-]+                                                   # numbers and times
    | (?:(?:[A-Z]?[a-z]{1,14}+|[A-Z]{1,14}+)?+[0-9]{0,8}+(?:[/_-]|$))++   # paths, snake_case
    | [a-z]*+(?:[A-Z][a-z]{2,}+[0-9]*+)++                            # camelCase
    """,
    re.VERBOSE,
)
_DIGEST_LABEL = re.compile(
    r"(?i)(?:md5|sha-?\d+|checksum|digest|etag|commit|base64,)\W{0,4}$"
)
_LABEL_LOOKBACK_CHARS = 16
_INTEGRITY_PREFIXES = ("md5-", "sha1-", "sha256-", "sha384-", "sha512-")

_STRICT_MARGIN = 0.2
_LEAST_LENGTH = 8
_STRICT_BELOW_LENGTH = 16
_LEAST_JUMBLED = 3
_MIXED_RUN = (
    r"(?:^|[^!-~])(?P<run>[!-~]*?(?:[a-z][A-Z]|[0-9][A-Za-z]|[A-Z]{2}[a-z])[!-~]*)"
)
_KEY_PATTERN = re.compile(r"(?P<value>[A-Za-z0-9+/_-]{8,}={0,2})")
# Ordered from broadest to narrowest. The first strips a leading key name and enclosing punctuation.
_STRING_PATTERNS = (
    re.compile(
        r"""["'`(\[{<]*+(?:[A-Z_]{2,}["']?[:=]["']?|[A-Z]?[a-z_-]{2,}["']?[:=]["']?)?+"""
        r"""(?P<value>[!-~]*[^"'`)\]}>.,:;])?[!-~]*"""
    ),
    re.compile(r"(?P<value>[A-Za-z0-9!#$%&*?@^~+/_-]{8,}={0,2})"),
    _KEY_PATTERN,
    re.compile(r"(?P<value>[A-Za-z0-9+]{8,}={0,2})"),
)
_ESCAPE_PATTERN = re.compile(
    r"\\(?:x[0-9a-fA-F]{2}|u[0-9a-fA-F]{4}|[nrt])|(?:%[0-9A-F]{2}){2,}|%20"
)
_ALNUM_RUN = re.compile(r"[A-Za-z0-9]+")
_WORDLIKE = re.compile(r"[A-Za-z][a-z]{3}|[A-Z]{4}|[0-9]{3}")
_BENIGN_RUN = re.compile(
    r"""
      [0-9]*+(?:[A-Z]?[a-z]++|[A-Z]++s?)?+[0-9]*+                    # words, units and versions
    | (?:[a-z]++|[A-Z]+)?[0-9]*+(?:[A-Z][a-z]{2,}+[0-9]*+)++         # camelCase
    | 0[xX][0-9a-fA-F]++[uUlL]* | [0-9a-f]{1,12} | [0-9A-F]{1,12}    # constants, short digests
    | [0-9TZ]++                                                      # times
    """,
    re.VERBOSE,
)

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


class _SecretScanner:
    def __init__(self, vocab_bytes: bytes, max_chars_per_token: float) -> None:
        entries = map(bytes.split, vocab_bytes.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        self._encoding = tiktoken.Encoding(
            "secret-scan",
            pat_str=_PRE_TOKENIZER_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        self._max_chars_per_token = max_chars_per_token

    def __call__(self, texts: pa.StringArray) -> pa.ListArray:
        spans_by_row = [[] for _ in range(len(texts))]
        for kind, (pattern, min_length) in KNOWN_SECRET_PATTERNS.items():
            for row_idx, match in _iter_matches(texts, pattern):
                if len(match["value"]) >= min_length:
                    spans_by_row[row_idx].append((kind, *match.span()))
        for row_idx, match in _iter_matches(texts, _CANDIDATE_PATTERN):
            spans_by_row[row_idx] += [
                (RANDOM_KIND, *m.span()) for m in self._random_strings(match)
            ]
        for row_idx, match in _iter_matches(texts, _MIXED_RUN):
            spans = self._jumbled_spans(match.string, *match.span("run"))
            spans_by_row[row_idx] += [(RANDOM_KIND, *span) for span in spans]
        return pa.array(
            [list(_sort_and_deduplicate_spans(spans)) for spans in spans_by_row],
            _SPANS_TYPE,
        )

    def _random_strings(self, candidate: re.Match) -> list[re.Match]:
        """Return the candidate if it looks random, otherwise its random-looking substrings.

        Substrings are checked because words around a key raise the characters-per-token ratio.
        """
        text, (start, end) = candidate.string, candidate.span()
        if _is_labelled_digest(text, start):
            return []
        if self._is_random(candidate[0]):
            return [candidate]
        return [
            part
            for part in _LONG_PART.finditer(text, start, end)
            if self._is_random(part[0])
        ]

    def _jumbled_spans(
        self, text: str, start: int, end: int, level: int = 0
    ) -> Iterator[tuple[int, int]]:
        """Yield the widest spans in the range that look random despite being short or having symbols."""
        for match in _STRING_PATTERNS[level].finditer(text, start, end):
            value = match["value"] or ""
            span = match.span("value")
            if len(value) < _LEAST_LENGTH:
                continue
            is_digest = _is_labelled_digest(text, span[0])
            margin = (
                0
                if value.isalnum() and len(value) >= _STRICT_BELOW_LENGTH
                else _STRICT_MARGIN
            )
            if (
                not is_digest
                and _looks_random(value)
                and self._is_random(value, margin)
            ):
                yield span
            elif level + 1 < len(_STRING_PATTERNS) and not (
                is_digest and match.re is _KEY_PATTERN
            ):
                yield from self._jumbled_spans(text, *span, level + 1)

    def _is_random(self, value: str, margin: float = 0) -> bool:
        if _NON_SECRET_PATTERN.fullmatch(value):
            return False
        tokens = self._encoding.encode_ordinary(value)
        return len(value) <= (self._max_chars_per_token - margin) * len(tokens)


def with_secret_spans(
    docs_df: DataFrame,
    vocabulary: str = VOCABULARY,
    max_chars_per_token: float = MAX_CHARS_PER_TOKEN,
) -> DataFrame:
    """Add or replace a `secrets` column with the `kind`, `start` and `end` of each secret in `text`.

    Offsets are zero-based code point indices, and `end` is exclusive. Spans are sorted by start,
    then by kind. Spans of different known kinds may overlap; a random-string span is dropped if one
    of them contains it. Null or empty text has no spans. Each row is scanned independently.
    """
    vocab_bytes = tokenizer_path(vocabulary).read_bytes()
    result_type = "array<struct<kind: string, start: bigint, end: bigint>>"
    spans = map_texts(
        lambda: _SecretScanner(vocab_bytes, max_chars_per_token), result_type
    )
    return docs_df.withColumn("secrets", spans)


def scan_secrets(
    spark: SparkSession,
    data: SourceLike,
    *,
    vocabulary: str = VOCABULARY,
    max_chars_per_token: float = MAX_CHARS_PER_TOKEN,
) -> DataFrame:
    """Report the location of secrets in each document without exposing their values.

    `spans` lists them as `kind:start:end`. `base_sha256` is the digest of that list restricted to
    the known kinds, so it does not depend on the vocabulary.
    """

    def count_spans(kind: str) -> Column:
        return expr(
            f"bigint(size(filter(secrets, s -> s.kind = '{kind}'))) AS n_{kind}"
        )

    def format_spans(spans: Column | str) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    known_spans = F.filter("secrets", lambda span: span["kind"] != RANDOM_KIND)
    return with_secret_spans(
        read_texts(spark, data), vocabulary, max_chars_per_token
    ).select(
        "doc_id",
        *map(count_spans, KNOWN_SECRET_PATTERNS),
        sha2(format_spans(known_spans), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
        count_spans(RANDOM_KIND),
    )


def _iter_matches(
    texts: pa.StringArray, pattern: str
) -> Iterator[tuple[int, re.Match]]:
    """Yield each match with its row index, prefiltering rows with Arrow's faster regex engine."""
    for row_idx in np.flatnonzero(pc.match_substring_regex(texts, pattern)):
        for match in re.finditer(pattern, texts[row_idx].as_py(), re.ASCII):
            yield row_idx, match


def _is_labelled_digest(text: str, start: int) -> bool:
    label = _DIGEST_LABEL.search(text, max(start - _LABEL_LOOKBACK_CHARS, 0), start)
    return bool(label) or text.startswith(_INTEGRITY_PREFIXES, start)


def _looks_random(value: str) -> bool:
    """Return whether random-looking segments have at least as many characters as words and numbers.

    Long runs that match `_CANDIDATE_PATTERN` are ignored because they are checked separately.
    """
    random_chars = wordlike_chars = 0
    for segment in _ALNUM_RUN.findall(
        _ESCAPE_PATTERN.sub(" ", re.sub(_CANDIDATE_PATTERN, " ", value))
    ):
        if not _BENIGN_RUN.fullmatch(segment):
            random_chars += len(segment)
        elif _WORDLIKE.search(segment):
            wordlike_chars += len(segment)
    return random_chars >= max(wordlike_chars, _LEAST_JUMBLED)


def _sort_and_deduplicate_spans(
    spans: list[tuple[str, int, int]],
) -> Iterator[tuple[str, int, int]]:
    known_spans = [span for span in spans if span[0] != RANDOM_KIND]
    random_spans = sorted(set(spans) - set(known_spans), key=lambda span: -span[2])
    max_end = 0
    for kind, start, end in sorted(
        known_spans + random_spans, key=lambda span: span[1]
    ):
        if kind != RANDOM_KIND or end > max_end:
            yield kind, start, end
        max_end = max(max_end, end)
