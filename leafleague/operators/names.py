"""Normalization and fuzzy matching of garden names.

Names are deduplicated before they are matched, and candidate pairs are never enumerated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    concat,
    count,
    desc,
    expr,
    greatest,
    lead,
    least,
    left,
    length,
    lit,
    min_by,
    pandas_udf,
    regexp_replace,
    reverse,
    substr,
    trim,
    when,
    xxhash64,
)

from leafleague.functions.amounts import sum_quantity
from leafleague.operators.ordering import RowNumber, with_window_measures
from leafleague.session import get_shuffle_partitions
from leafleague.sources.scratch import stage, stage_if_large

_MOST_FREQUENT_SPELLING = "min_by(garden_mdm, (-row_count, garden_mdm))"


def count_spellings(transactions: DataFrame) -> DataFrame:
    """Return the `row_count` and `sold_qty` of each distinct non-null `garden_mdm`."""
    spellings = transactions.where("garden_mdm IS NOT NULL").groupBy("garden_mdm")
    return spellings.agg(
        count("*").alias("row_count"), sum_quantity().alias("sold_qty")
    )


def find_variants(spellings: DataFrame) -> DataFrame:
    """Return spellings that share a normalized `plain_name`, with their canonical `main_name`.

    Normalization ignores case, Unicode form and extra whitespace, but preserves accents.
    """
    normalized = _with_normalized_names(spellings)
    canonical_names = (
        normalized.where("plain_name != ''")
        .groupBy("plain_name")
        .agg(
            count("*").alias("spellings"),
            expr(f"{_MOST_FREQUENT_SPELLING} AS main_name"),
        )
        .where("spellings > 1")
    )
    return normalized.join(stage_if_large(canonical_names), "plain_name").drop(
        "spellings"
    )


def aggregate_variants(spellings: DataFrame) -> DataFrame:
    """Return the most frequent spelling, total row count and total quantity per `plain_name`."""
    return (
        _with_normalized_names(spellings)
        .groupBy("plain_name")
        .agg(
            expr(f"{_MOST_FREQUENT_SPELLING} AS garden_mdm"),
            F.sum("row_count").alias("row_count"),
            sum_quantity("sold_qty").alias("sold_qty"),
        )
    )


def with_canonical_names(transactions: DataFrame, variants: DataFrame) -> DataFrame:
    """Replace each garden name variant in the transactions with its canonical name."""
    name_mapping = stage(
        variants.where("garden_mdm != main_name").select("garden_mdm", "main_name")
    )
    return (
        transactions.join(name_mapping, "garden_mdm", "left")
        .withColumn("garden_mdm", coalesce("main_name", "garden_mdm"))
        .drop("main_name")
    )


def find_likely_typos(name_counts: DataFrame) -> DataFrame:
    """Match each normalized name to the most frequent name one edit away that outranks it, if any.

    An edit is a substitution, insertion, deletion or adjacent transposition. Two names are within
    one edit exactly when they share a *blocking key* (the `mould` column): the prefix and suffix
    around the edit, plus any transposed pair. Keeping only the most frequent name per key finds
    each name's best match without enumerating pairs.
    """
    frequency_order = [desc("row_count"), "garden_mdm"]
    names = stage(
        with_window_measures(name_counts, [], frequency_order, name_no=RowNumber())
    )
    blocking_keys = stage_if_large(_generate_blocking_keys(names))
    blocks = blocking_keys.groupBy("mould").agg(
        F.min("name_no").alias("best"), F.max("name_no").alias("worst")
    )
    best_matches = (
        blocking_keys.join(stage(blocks.where("best < worst")), "mould")
        .where("best < name_no")
        .groupBy("name_no")
        .agg(F.min("best").alias("best"), min_by("place", "best").alias("place"))
    )
    suggestions = names.selectExpr(
        "name_no AS best",
        "plain_name AS likely_plain",
        "garden_mdm AS likely_name",
        "row_count AS likely_rows",
    )
    return (
        names.join(best_matches, "name_no")
        .join(suggestions, "best")
        .where(
            _is_within_one_edit(col("plain_name"), col("likely_plain"), col("place"))
        )
        .select("garden_mdm", "row_count", "sold_qty", "likely_name", "likely_rows")
    )


def _with_normalized_names(spellings: DataFrame) -> DataFrame:
    # Spark has no built-in function for Unicode normalization.
    normalize = pandas_udf(
        lambda names: names.str.normalize("NFKC").str.upper(), "string"
    )
    normalized_name = trim(regexp_replace(normalize("garden_mdm"), r"[ \t\r\n]+", " "))
    return stage(spellings.withColumn("plain_name", normalized_name))


def _is_within_one_edit(name: Column, other: Column, position: Column) -> Column:
    """Return whether two names differ by at most one edit, at the zero-based `position`."""

    def get_suffix(text: Column, offset: int) -> Column:
        return substr(text, position + offset + 1)

    transposed = concat(
        reverse(left(get_suffix(other, 0), lit(2))), get_suffix(other, 2)
    )
    return (left(name, position) == left(other, position)) & (
        get_suffix(name, 1).isin(get_suffix(other, 0), get_suffix(other, 1))
        | get_suffix(name, 0).isin(get_suffix(other, 1), transposed)
    )


def _generate_blocking_keys(names: DataFrame) -> DataFrame:
    """Generate up to three hashed blocking keys for each position in each name, including its end.

    The prefix hash is the XOR of the hashes of its (position, character) pairs. The suffix hash is
    the same, with positions counted from the end. Both are running aggregates, so the cost is
    linear in the name's length.
    """
    name_window = Window.partitionBy("name_no").orderBy("place")
    prefix_window = name_window.rowsBetween(Window.unboundedPreceding, -1)
    suffix_window = Window.partitionBy("name_no").orderBy(desc("place"))
    # Compute the length before exploding, or it would be recomputed for every character.
    with_length = names.withColumn("size", length("plain_name"))
    chars = with_length.repartition(
        get_shuffle_partitions(names.sparkSession), "name_no"
    ).selectExpr(
        "name_no",
        "size",
        "posexplode(regexp_extract_all(plain_name, '(?s).?', 0)) AS (place, letter)",
    )
    hashed = chars.withColumns(
        {
            "before": bit_xor(xxhash64("place", "letter")).over(prefix_window),
            "rest": bit_xor(xxhash64(expr("size - place"), "letter")).over(
                suffix_window
            ),
        }
    )
    char = col("letter")
    next_char = lead("letter").over(name_window)
    sorted_pair = concat(lit("~"), least(char, next_char), greatest(char, next_char))

    def build_key(placeholder: Column, width: int) -> Column:
        suffix_hash = lead("rest", width).over(name_window)
        return when(
            suffix_hash.isNotNull(),
            xxhash64("place", "before", placeholder, suffix_hash),
        )

    key_array = array(
        build_key(lit("?"), 0), build_key(lit("?"), 1), build_key(sorted_pair, 2)
    )
    blocking_keys = hashed.select("name_no", "place", key_array.alias("moulds"))
    return blocking_keys.selectExpr(
        "name_no", "place", "explode(array_compact(moulds)) AS mould"
    )
