"""Sketch-based approximate aggregations that trade accuracy for speed."""

from leafleague.plans.estimates.sketches import (
    approx_distinct_buyers,
    approx_heavy_traders,
    approx_price_quantiles,
)

__all__ = ["approx_distinct_buyers", "approx_heavy_traders", "approx_price_quantiles"]
