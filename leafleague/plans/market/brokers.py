"""History of each garden's primary broker."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    expr,
    lag,
    max_by,
    min_by,
    row_number,
)

from leafleague.functions.seasons import in_week_range, sale_week
from leafleague.operators.selection import filter_priced_lots
from leafleague.operators.standings import aggregate_lots, aggregate_trade
from leafleague.sources.tables import SourceLike, read_transactions


def broker_spells(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Group each garden's consecutive sales with the same primary broker into spells (gaps and islands).

    A sale's primary broker is the one that sold the most weight, with ties broken by lowest code.
    A spell's quantity and average price include only that broker's lots. Sales that the garden
    missed do not end a spell.
    """
    sale_keys = ["season", "sale_week"]
    lots = filter_priced_lots(
        read_transactions(spark, data), "garden_mdm", "broker_code"
    )
    weekly_lots = lots.filter(in_week_range()).withColumn("sale_week", sale_week())
    broker_totals = aggregate_lots(
        weekly_lots, ["garden_mdm", *sale_keys, "broker_code"]
    )

    # A garden has only one aggregated row per sale and broker, so a single repartition by garden
    # can be reused by every later step.
    sale_window = Window.partitionBy("garden_mdm", *sale_keys)
    rank_window = sale_window.orderBy(desc("total_weight"), "broker_code")
    garden_window = Window.partitionBy("garden_mdm").orderBy(*sale_keys)
    primary_broker_sales = (
        broker_totals.repartition("garden_mdm")
        .withColumn("place", row_number().over(rank_window))
        .filter("place = 1")
        .withColumn(
            "stayed",
            lag("broker_code").over(garden_window).eqNullSafe(col("broker_code")),
        )
        .withColumn("spell_no", count_if(~col("stayed")).over(garden_window))
        .withColumn("sale_order", expr("season * 100 + sale_week"))
    )
    spell_keys = ["garden_mdm", "spell_no", "broker_code"]
    spell_aggs = {
        "first_season": F.min("season"),
        "first_week": min_by("sale_week", "sale_order"),
        "last_season": F.max("season"),
        "last_week": max_by("sale_week", "sale_order"),
        "sales": count("*"),
    }
    spells = aggregate_trade(
        primary_broker_sales,
        spell_keys,
        *(agg.alias(name) for name, agg in spell_aggs.items()),
    )
    return spells.select(*spell_keys, *spell_aggs, "sold_qty", "avg_price")
