"""Sensitivity of the weekly report's ranks to cutoffs, amendments, and late or unvalued lots."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    lit,
    when,
)

from leafleague.functions.amounts import safe_divide, sum_quantity, sum_value
from leafleague.functions.seasons import DEFAULT_PERIOD, Period, loaded_before
from leafleague.operators.amendments import get_amended_lots, get_upsert_rows
from leafleague.operators.ordering import GroupSum
from leafleague.operators.reshaping import pivot_sides
from leafleague.operators.routing import route_to_segments
from leafleague.operators.selection import filter_valid_year
from leafleague.operators.standings import (
    qualifying_price,
    with_dense_rank,
    aggregate_trade,
)
from leafleague.segments import read_segments
from leafleague.sources.schemas import SEGMENT_ID_COLUMNS
from leafleague.sources.tables import SourceLike, read_table, read_transactions

SCENARIO_CUTOFFS = tuple(map(Decimal, ["0.001", "5000", "10000", "20000", "50000"]))


def cutoff_sensitivity(
    spark: SparkSession,
    data: SourceLike,
    *,
    period: Period = DEFAULT_PERIOD,
    cutoffs: Sequence[Decimal] = SCENARIO_CUTOFFS,
) -> DataFrame:
    """Rank gardens for the current season under each of the given quantity cutoffs."""
    transactions = filter_valid_year(
        read_transactions(spark, data), "garden_mdm"
    ).filter(period.covers_current())
    totals = aggregate_trade(
        route_to_segments(transactions, read_segments(spark, data)),
        [*SEGMENT_ID_COLUMNS, "garden_mdm"],
    )
    cutoff_array = lit(sorted(set(cutoffs))).cast("array<decimal(18,3)>")
    qualified = totals.withColumn("trial_cutoff", explode(cutoff_array)).filter(
        "sold_qty >= trial_cutoff"
    )
    ranked = with_dense_rank(
        qualified,
        ["segment_no", "trial_cutoff"],
        col("avg_price"),
        ranked_gardens=GroupSum(lit(1)),
    )
    return ranked.select(
        "segment",
        "trial_cutoff",
        "garden_mdm",
        "sold_qty",
        "avg_price",
        "price_rank",
        "ranked_gardens",
    )


def restated_ranks(
    spark: SparkSession, data: SourceLike, *, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the gardens whose quantity, value or rank changes after applying broker amendments.

    Each transaction is tagged with the versions it belongs to (old, new or both), so both
    versions are computed in a single scan.
    """
    amendments = read_table(spark, data, "lot_amendments")
    superseded = get_amended_lots(amendments).withColumn("versions", lit(["old"]))
    versioned = (
        read_transactions(spark, data)
        .join(superseded, "lot_id", "left")
        .unionByName(
            get_upsert_rows(amendments).withColumn("versions", lit(["new"])),
            allowMissingColumns=True,
        )
    )
    transactions = filter_valid_year(versioned, "garden_mdm").filter(period.covers())
    routed = route_to_segments(transactions, read_segments(spark, data)).withColumn(
        "version", explode(coalesce("versions", lit(["old", "new"])))
    )
    garden_keys = [*SEGMENT_ID_COLUMNS, "season", "garden_mdm"]
    ranked = with_dense_rank(
        aggregate_trade(routed, [*garden_keys, "cutoff", "version"]),
        ["segment_no", "season", "version"],
        qualifying_price(col("cutoff")),
        "rank",
    ).withColumnsRenamed({"sold_qty": "qty", "total_value": "value"})
    version_filters = {version: col("version") == version for version in ("old", "new")}
    measures = ["qty", "value", "rank"]
    return (
        pivot_sides(ranked, garden_keys, version_filters, measures)
        .filter(
            "NOT (old_qty <=> new_qty AND old_value <=> new_value AND old_rank <=> new_rank)"
        )
        .select(
            *garden_keys,
            *(
                f"{version}_{measure}"
                for measure in measures
                for version in version_filters
            ),
        )
        .drop("segment_no")
    )


def late_row_rank_shift(
    spark: SparkSession,
    data: SourceLike,
    *,
    period: Period = DEFAULT_PERIOD,
    published_at: str = "2025-05-26",
) -> DataFrame:
    """Compare current-season ranks as of `published_at` with ranks that include late-arriving rows."""
    transactions = filter_valid_year(
        read_transactions(spark, data), "garden_mdm"
    ).filter(period.covers_current())
    is_on_time = loaded_before(published_at)
    totals = aggregate_trade(
        route_to_segments(transactions, read_segments(spark, data)),
        [*SEGMENT_ID_COLUMNS, "cutoff", "garden_mdm"],
        when(
            bool_or(is_on_time), sum_quantity(when(is_on_time, col("total_weight")))
        ).alias("known_qty"),
        sum_value(when(is_on_time, col("sale_value"))).alias("known_value"),
        count_if(~is_on_time).alias("late_rows"),
    )
    gardens = totals.withColumn(
        "known_price", safe_divide("known_value", "known_qty")
    ).withColumnsRenamed({"sold_qty": "final_qty", "avg_price": "final_price"})
    output_cols = []
    for version in ("known", "final"):
        qty_col, price_col, rank_col = (
            f"{version}_{measure}" for measure in ("qty", "price", "rank")
        )
        score = qualifying_price(col("cutoff"), qty_col, price_col)
        gardens = with_dense_rank(gardens, ["segment_no"], score, rank_col)
        output_cols += [qty_col, price_col, rank_col]
    return gardens.select("segment", "garden_mdm", *output_cols, "late_rows")


def unvalued_lot_impact(
    spark: SparkSession, data: SourceLike, *, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Compare qualifying gardens' prices and ranks with and without lots whose sale value is null."""
    transactions = filter_valid_year(
        read_transactions(spark, data), "garden_mdm"
    ).filter(period.covers())
    totals = aggregate_trade(
        route_to_segments(transactions, read_segments(spark, data)),
        [*SEGMENT_ID_COLUMNS, "cutoff", "season", "garden_mdm"],
        sum_quantity(expr("if(sale_value IS NULL, total_weight, NULL)")).alias(
            "unvalued_qty"
        ),
    )
    valued_qty = expr("sold_qty - unvalued_qty")
    gardens = totals.filter("sold_qty >= cutoff").withColumn(
        "valued_price", when(valued_qty > 0, safe_divide("total_value", valued_qty))
    )
    for price_col, rank_col in {
        "avg_price": "price_rank",
        "valued_price": "valued_rank",
    }.items():
        gardens = with_dense_rank(
            gardens, ["segment_no", "season"], col(price_col), rank_col
        )
    return gardens.select(
        "segment",
        "season",
        "garden_mdm",
        "sold_qty",
        "unvalued_qty",
        "avg_price",
        "valued_price",
        "price_rank",
        "valued_rank",
    )
