"""Checks for inconsistent garden data that splits a garden across report rows or reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, desc, row_number

from leafleague.operators.names import (
    find_likely_typos,
    count_spellings,
    find_variants,
    aggregate_variants,
)
from leafleague.operators.selection import filter_valid_year
from leafleague.operators.standings import aggregate_trade
from leafleague.sources.tables import SourceLike, read_transactions


def garden_name_variants(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Find spelling variants of garden names and propose the most frequent as the canonical name.

    Names match if they differ only in case, whitespace or Unicode normalisation form.
    """
    variants = find_variants(count_spellings(read_transactions(spark, data)))
    return variants.select(
        "garden_mdm", "plain_name", "main_name", "row_count", "sold_qty"
    )


def garden_name_typos(
    spark: SparkSession, data: SourceLike, *, times_commoner: int = 10
) -> DataFrame:
    """Find rare garden names that are one edit away from a much more frequent name.

    Spellings grouped by `garden_name_variants` count as one name, represented by the most frequent.
    """
    spellings = count_spellings(read_transactions(spark, data))
    candidates = find_likely_typos(aggregate_variants(spellings))
    return candidates.filter(col("likely_rows") >= times_commoner * col("row_count"))


def garden_listing_conflicts(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Find gardens with multiple areas or producer types in a season and flag the most frequent."""
    garden_keys = ["season", "garden_mdm"]
    listing_keys = ["area", "est_blf"]
    transactions = filter_valid_year(
        read_transactions(spark, data), *garden_keys, *listing_keys
    )
    listings = aggregate_trade(
        transactions, [*garden_keys, *listing_keys], count("*").alias("row_count")
    )
    # Window partitions stay small: one row per (area, est_blf) pair, regardless of lot count.
    garden_window = Window.partitionBy(*garden_keys)
    frequency_window = garden_window.orderBy(desc("row_count"), *listing_keys)
    return listings.select(
        *garden_keys,
        *listing_keys,
        "row_count",
        "sold_qty",
        count("*").over(garden_window).alias("listings"),
        (row_number().over(frequency_window) == 1).alias("is_main"),
    ).filter("listings > 1")
