"""Rule-based quality filtering, backed by a ledger table of per-document metrics and failure bits.

The texts are scanned once. Each rule then sets one bit based on the metrics, and a *policy* is a
bitmask over those bits. Changing the policy or running a rule ablation only needs the ledger.

A word is a run of characters other than ASCII whitespace, and only lines containing a word are
counted. Null text is treated as empty. Rows are evaluated independently, so duplicate rows get the
same ledger entry.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, inline, lit, struct

from leafleague.llm.batches import map_texts, split_words, to_bytes
from leafleague.llm.tables import read_texts, with_struct_fields
from leafleague.sources.schemas import to_ddl
from leafleague.sources.store import Store, Table
from leafleague.sources.tables import SourceLike

SYMBOLS = b"#*$%&|<>"

MEASUREMENTS = dict.fromkeys(
    [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "n_lines",
        "n_letter_words",
        "n_upper_words",
        "n_bullet_lines",
        "n_ellipsis_lines",
    ],
    "bigint",
)

# Failure condition for each rule. A rule's position determines its bit in stored ledgers, so new
# rules must be appended at the end.
RULES = {
    "too_short": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "100 * n_symbols > 10 * word_chars",
    "few_letter_words": "100 * n_letter_words < 70 * n_words",
    "shouting": "100 * n_upper_words > 60 * n_words",
    "odd_word_length": "word_chars NOT BETWEEN 2 * n_words AND 20 * n_words",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "bullet_list": "100 * n_bullet_lines > 90 * n_lines",
    "teasers": "100 * n_ellipsis_lines > 50 * n_lines",
}
RULE_BITS = {name: 1 << position for position, name in enumerate(RULES)}

LEDGER = Table(
    "rule_ledger", {"doc_id": "bigint", **MEASUREMENTS, "failure_bits": "bigint"}
)


@dataclass(frozen=True)
class QualityPolicy:
    """The rules that a document must pass to be kept."""

    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        """The bitmask of this policy's rules."""
        return sum(RULE_BITS[name] for name in set(self.rules))

    def failures(self) -> Column:
        """Return a ledger row's failure bits, masked to this policy's rules."""
        return col("failure_bits").bitwiseAND(self.mask)

    def keeps(self) -> Column:
        """Return whether a ledger row passes every rule in this policy."""
        return self.failures() == 0


# Published versions must never change, so that earlier selections stay reproducible.
POLICIES = {1: QualityPolicy(("too_short", "repeated_phrases"))}
POLICIES[2] = QualityPolicy(
    (
        *POLICIES[1].rules,
        "many_symbols",
        "few_letter_words",
        "shouting",
        "odd_word_length",
    )
)
POLICIES[3] = QualityPolicy(
    (*POLICIES[2].rules, "repeated_lines", "bullet_list", "teasers")
)
BASE_VERSION = 1
DEFAULT_VERSION = 2


def with_quality_metrics(docs: DataFrame) -> DataFrame:
    """Add the metrics and `failure_bits` for each `text`, replacing columns of the same name."""
    metrics_df = with_struct_fields(
        docs, map_texts(lambda: _measure_texts, to_ddl(MEASUREMENTS)), MEASUREMENTS
    )
    bits_expr = " | ".join(
        f"IF({condition}, {RULE_BITS[name]}L, 0L)" for name, condition in RULES.items()
    )
    return metrics_df.withColumn("failure_bits", expr(bits_expr))


def keep_passing(
    docs: DataFrame, policy: QualityPolicy = POLICIES[DEFAULT_VERSION]
) -> DataFrame:
    """Return the rows that pass `policy`, with their columns unchanged. Requires no shuffle."""
    ledger = with_quality_metrics(docs.select("text", struct("*").alias("row")))
    return ledger.filter(policy.keeps()).select("row.*")


def ablate_rules(ledger: DataFrame, policy: QualityPolicy) -> DataFrame:
    """Summarize the impact of each rule in `policy`, omitting rules that reject nothing.

    `failed_docs` counts the documents that fail the rule. `regained_docs` and `regained_words` count
    what would be kept without it. `always_with` is the bitmask of other rules failed by all of those
    failing documents, which make this rule redundant; `ever_with` covers those failed by any.
    """
    failure_counts = ledger.groupBy(policy.failures().alias("bits")).agg(
        expr("count(*) AS docs"), expr("sum(n_words) AS words")
    )
    rules = [
        struct(lit(name), lit(RULE_BITS[name]).cast("long")) for name in policy.rules
    ]
    return (
        failure_counts.select("*", inline(array(*rules)).alias("rule", "bit"))
        .filter("bits & bit != 0")
        .groupBy("rule", "bit")
        .agg(
            expr("sum(docs) AS failed_docs"),
            expr("sum(IF(bits = bit, docs, 0)) AS regained_docs"),
            expr("sum(IF(bits = bit, words, 0)) AS regained_words"),
            expr("bit_and(bits ^ bit) AS always_with"),
            expr("bit_or(bits ^ bit) AS ever_with"),
        )
    )


def quality_ledger(
    spark: SparkSession,
    data: SourceLike,
    *,
    output: str | None = None,
    version: int = DEFAULT_VERSION,
) -> DataFrame:
    """Write every document's metrics and failure bits to the ledger, then apply a policy version.

    `base_failed` flags documents that the base policy already rejects.
    """
    store = Store(spark, output)
    _write_ledger(store, data)
    return store.read(LEDGER).select(
        "doc_id",
        *list(MEASUREMENTS)[:5],
        (~POLICIES[BASE_VERSION].keeps()).alias("base_failed"),
        POLICIES[version].keeps().alias("kept"),
        "failure_bits",
        lit(version).alias("policy_version"),
    )


def quality_rule_ablation(
    spark: SparkSession,
    data: SourceLike,
    *,
    output: str | None = None,
    version: int = DEFAULT_VERSION,
) -> DataFrame:
    """Report what each rule of a policy rejects, and what removing the rule would recover.

    If `output` already contains a ledger, it is reused and no text is read.
    """
    store = Store(spark, output)
    if not store.files(LEDGER).folders:
        _write_ledger(store, data)
    return ablate_rules(store.read(LEDGER), POLICIES[version])


def _write_ledger(store: Store, data: SourceLike) -> None:
    ledger = with_quality_metrics(read_texts(store.spark, data))
    store.commit(store.write(LEDGER, ledger), notes={"rules": RULES})


def _measure_texts(texts: pa.StringArray) -> pa.StructArray:
    text_bytes, offsets = to_bytes(texts)
    is_symbol = np.isin(np.arange(256), list(SYMBOLS))
    metrics = {
        "n_symbols": np.diff(
            np.searchsorted(np.flatnonzero(is_symbol[text_bytes]), offsets)
        ),
        **_measure_words(texts),
        **_measure_lines(texts),
    }
    columns = [metrics[name].astype(np.int64) for name in MEASUREMENTS]
    return pa.StructArray.from_arrays(columns, list(MEASUREMENTS))


def _measure_words(texts: pa.StringArray) -> dict[str, np.ndarray]:
    words, text_indices = split_words(texts)
    encoded = words.dictionary_encode()
    vocabulary = encoded.dictionary
    word_ids = encoded.indices.to_numpy()
    word_metrics = {
        "n_words": None,
        "word_chars": np.asarray(pc.utf8_length(vocabulary))[word_ids],
        "n_repeat_words": _repeated_trigram_mask(word_ids, text_indices),
        "n_letter_words": np.asarray(pc.match_substring_regex(vocabulary, r"\pL"))[
            word_ids
        ],
        "n_upper_words": np.asarray(pc.utf8_is_upper(vocabulary))[word_ids],
    }
    return {
        name: np.bincount(text_indices, values, len(texts))
        for name, values in word_metrics.items()
    }


def _repeated_trigram_mask(
    word_ids: np.ndarray, text_indices: np.ndarray
) -> np.ndarray:
    """Flag each word that is part of a trigram occurring more than once in its text."""
    earlier, later = _find_duplicate_rows(
        word_ids[:-2].astype(np.int64) << 32 | word_ids[1:-1], word_ids[2:]
    )
    in_same_text = text_indices[earlier] == text_indices[later + 2]
    mask = np.zeros(len(word_ids), bool)
    for starts, offset in itertools.product(
        [earlier[in_same_text], later[in_same_text]], range(3)
    ):
        mask[starts + offset] = True
    return mask


def _measure_lines(texts: pa.StringArray) -> dict[str, np.ndarray]:
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    text_indices = pc.list_parent_indices(line_lists).to_numpy()
    trimmed = pc.ascii_trim_whitespace(lines)
    has_word = np.asarray(pc.binary_length(trimmed)) > 0

    _, duplicate_indices = _find_duplicate_rows(
        lines.dictionary_encode().indices.to_numpy(), text_indices
    )
    is_duplicate = np.zeros(len(lines), bool)
    is_duplicate[duplicate_indices] = has_word[duplicate_indices]

    ends_with_ellipsis = pc.or_(
        pc.ends_with(trimmed, "..."), pc.ends_with(trimmed, "…")
    )
    line_metrics = {
        "n_lines": has_word,
        "n_dup_lines": is_duplicate,
        "n_bullet_lines": np.asarray(pc.match_substring_regex(trimmed, "^[-*•‣◦] ")),
        "n_ellipsis_lines": np.asarray(ends_with_ellipsis),
    }
    return {
        name: np.bincount(text_indices, values, len(texts))
        for name, values in line_metrics.items()
    }


def _find_duplicate_rows(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each row that has a later duplicate, and that of its next occurrence."""
    order = np.lexsort(columns)
    is_duplicate = np.logical_and.reduce(
        [np.diff(column[order]) == 0 for column in columns]
    )
    return order[:-1][is_duplicate], order[1:][is_duplicate]
