"""Rating, clustering and forecasting models fitted to auction transactions."""

from leafleague.plans.models.confidence import rank_confidence
from leafleague.plans.models.forecast import cutoff_forecast
from leafleague.plans.models.lot_prices import lot_price_model
from leafleague.plans.models.ownership import ownership_families
from leafleague.plans.models.peer_groups import garden_peer_groups
from leafleague.plans.models.ratings import (
    garden_quality_index,
    trade_network_influence,
)
from leafleague.plans.models.recommendations import buyer_recommendations

__all__ = [
    "buyer_recommendations",
    "cutoff_forecast",
    "garden_peer_groups",
    "garden_quality_index",
    "lot_price_model",
    "ownership_families",
    "rank_confidence",
    "trade_network_influence",
]
