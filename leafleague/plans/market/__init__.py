"""Market analysis: volumes, price levels, price comparisons, and buyer and broker relationships."""

from leafleague.plans.market.brokers import broker_spells
from leafleague.plans.market.buyers import buyer_concentration, buyer_retention
from leafleague.plans.market.comparisons import (
    centre_price_spread,
    garden_price_premium,
    price_change_breakdown,
)
from leafleague.plans.market.overview import (
    garden_price_trend,
    market_cube,
    price_bands,
    weekly_market_comparison,
    weighted_price_quantiles,
)

__all__ = [
    "broker_spells",
    "buyer_concentration",
    "buyer_retention",
    "centre_price_spread",
    "garden_price_premium",
    "garden_price_trend",
    "market_cube",
    "price_bands",
    "price_change_breakdown",
    "weekly_market_comparison",
    "weighted_price_quantiles",
]
