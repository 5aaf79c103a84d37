"""Predict lot prices from historical sales."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, greatest, least, lit, log

from leafleague.functions.amounts import lot_price
from leafleague.functions.seasons import DEFAULT_PERIOD, in_week_range, sale_week
from leafleague.operators.joins import null_safe_join
from leafleague.operators.selection import filter_priced_lots
from leafleague.sources.scratch import stage
from leafleague.sources.tables import SourceLike, read_transactions

# Each effect is fitted to the residuals of the previous ones; the garden effect is fitted last.
MARKET_FACTORS = (
    ("grade_mdm",),
    ("area", "est_blf", "category"),
    ("sale_week",),
    ("season", "centre"),
)
# Pseudo-count that shrinks each effect towards 0, equivalent to this many zero-residual lots.
PRIOR_LOTS = 1.0
# Per-season decay applied to a lot's weight when fitting the garden effect.
SEASON_DECAY = 0.3
# Cap on log-price residuals, so outliers (e.g. a misplaced decimal point) can't dominate a garden.
MAX_RESIDUAL = 1.0


@dataclass(frozen=True)
class PriceModel:
    """Additive log-price model: a mean plus one effect per factor. Unseen values have zero effect.

    Effects are stored as DataFrames, so the model scales to any number of gardens.
    """

    mean: float
    effects: tuple[tuple[Sequence[str], DataFrame], ...] = ()

    def predict(self, lots: DataFrame) -> DataFrame:
        """Add the predicted log price as the `expected` column."""
        lots = lots.withColumn("expected", lit(self.mean))
        for factor, effect in self.effects:
            lots = (
                null_safe_join(lots, effect, factor, "left")
                .withColumn("expected", expr("expected + zeroifnull(effect)"))
                .drop("effect")
            )
        return lots

    def extended(
        self, lots: DataFrame, factor: Sequence[str], residual: Column, weight: Column
    ) -> PriceModel:
        """Return a new model with an effect for `factor`: the shrunken weighted mean of `residual`."""
        shrunken_mean = F.sum(residual * weight) / (F.sum(weight) + PRIOR_LOTS)
        effect = self.predict(lots).groupBy(*factor).agg(shrunken_mean.alias("effect"))
        return PriceModel(self.mean, (*self.effects, (factor, stage(effect))))


def fit_price_model(lots: DataFrame, season: int) -> PriceModel:
    """Fit the price model for a season on lots with `sale_week` and `actual_price` columns.

    Scans the lots twice: once to aggregate by market factors and once to fit the garden effects.
    """
    lots = lots.withColumn("log_price", log("actual_price"))
    market_stats = stage(
        lots.groupBy(*(column for factor in MARKET_FACTORS for column in factor)).agg(
            avg("log_price").alias("log_price"), count("*").alias("lots")
        )
    )
    model = PriceModel(
        market_stats.selectExpr("sum(log_price * lots) / sum(lots)").first()[0] or 0.0
    )
    residual = expr("log_price - expected")
    for factor in MARKET_FACTORS:
        model = model.extended(market_stats, factor, residual, col("lots"))
    clipped_residual = greatest(least(residual, lit(MAX_RESIDUAL)), lit(-MAX_RESIDUAL))
    recency_weight = F.pow(lit(SEASON_DECAY), season - col("season"))
    return model.extended(lots, ["garden_mdm"], clipped_residual, recency_weight)


def lot_price_model(
    spark: SparkSession,
    data: SourceLike,
    *,
    season: int = DEFAULT_PERIOD.cur_season,
    after_week: int = DEFAULT_PERIOD.to_week,
) -> DataFrame:
    """Train on sales through `after_week` and predict lot prices for the rest of the season."""
    lots = (
        filter_priced_lots(read_transactions(spark, data))
        .filter(in_week_range() & (col("season") <= season))
        .withColumns({"sale_week": sale_week(), "actual_price": lot_price()})
    )
    is_holdout = (col("season") == season) & in_week_range(first=after_week + 1)
    predictions = fit_price_model(lots.filter(~is_holdout), season).predict(
        lots.filter(is_holdout)
    )
    return predictions.selectExpr(
        "lot_id",
        "sale_week",
        "garden_mdm",
        "grade_mdm",
        "actual_price",
        "exp(expected) AS predicted_price",
    )
