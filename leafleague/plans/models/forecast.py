"""Forecast which gardens will reach the ranking cutoff by the end of the report period."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, exp, expr, lit, when

from leafleague.functions.amounts import sum_quantity
from leafleague.functions.seasons import DEFAULT_PERIOD, Period, in_week_range
from leafleague.operators.routing import route_to_segments
from leafleague.operators.selection import filter_valid_year
from leafleague.segments import read_segments
from leafleague.sources.schemas import SEGMENT_ID_COLUMNS
from leafleague.sources.scratch import stage
from leafleague.sources.tables import SourceLike, read_transactions

# Features available at forecast time. Quantities are relative to the shortfall from the cutoff.
FEATURES = {
    "pace": "ln((1 + offered_qty) / (1 + shortfall))",
    "lots": "ln(early_lots)",
    "last_season_pace": "zeroifnull(ln(0.1 + last_season_qty / (1 + shortfall)))",
    "is_new": "double(last_season_qty IS NULL)",
}


def cutoff_forecast(
    spark: SparkSession,
    data: SourceLike,
    *,
    period: Period = DEFAULT_PERIOD,
    after_week: int = 17,
) -> DataFrame:
    """Predict the probability that a garden below the cutoff at `after_week` reaches it by period end.

    Trains a logistic regression on earlier seasons. `reached` is the actual outcome, included for
    evaluation; the current season's labels are never used in training.
    """
    season = col("season")
    transactions = filter_valid_year(
        read_transactions(spark, data), "garden_mdm"
    ).filter(
        (season <= period.cur_season) & in_week_range(period.from_week, period.to_week)
    )
    routed = route_to_segments(transactions, read_segments(spark, data))
    features = stage(
        _build_undecided_features(
            routed, early=in_week_range(period.from_week, after_week)
        )
    )
    log_odds = _fit_log_odds(features.filter(season < period.cur_season))
    probability = (1 / (1 + exp(-log_odds))).alias("probability")
    return features.filter(season == period.cur_season).select(
        "segment", "garden_mdm", "early_qty", "reached", probability
    )


def _build_undecided_features(routed: DataFrame, early: Column) -> DataFrame:
    """Build features and labels per garden and season where early sales fall short of the cutoff."""
    weight = col("total_weight")
    season_totals = routed.groupBy(
        *SEGMENT_ID_COLUMNS, "cutoff", "garden_mdm", "season"
    ).agg(
        count_if(early).alias("early_lots"),
        sum_quantity(when(early, weight)).alias("early_qty"),
        sum_quantity(when(early & (weight > 0), weight))
        .cast("double")
        .alias("offered_qty"),
        sum_quantity(when(~early & (weight > 0), weight))
        .cast("double")
        .alias("later_qty"),
        (sum_quantity() >= col("cutoff")).alias("reached"),
    )
    season_window = Window.partitionBy("garden_mdm", "segment_no").orderBy("season")
    return (
        season_totals.withColumn(
            "last_season_qty",
            F.max("later_qty").over(season_window.rangeBetween(-1, -1)),
        )
        .filter("early_lots > 0 AND early_qty < cutoff")
        .withColumn("shortfall", expr("double(cutoff - early_qty)"))
        .withColumns({name: expr(feature) for name, feature in FEATURES.items()})
    )


def _fit_log_odds(history: DataFrame) -> Column:
    """Return the fitted log-odds expression, falling back to `pace` if either class is missing."""
    if not history.selectExpr("bool_or(reached) AND bool_or(NOT reached)").first()[0]:
        return col("pace")
    training = history.select(
        array_to_vector(array(*FEATURES)).alias("features"),
        expr("double(reached) AS label"),
    )
    model = LogisticRegression(regParam=0.01, tol=1e-4).fit(training)
    coefficients = zip(FEATURES, model.coefficients, strict=True)
    return sum(
        (col(name) * float(coef) for name, coef in coefficients), lit(model.intercept)
    )
