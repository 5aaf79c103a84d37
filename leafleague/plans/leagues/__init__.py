"""Additional ranking jobs: by other dimensions, over time, and under what-if scenarios."""

from leafleague.plans.leagues.market_wide import (
    dimension_leagues,
    garden_buyer_league,
    grade_garden_league,
    sale_top_gardens,
    season_pivot,
)
from leafleague.plans.leagues.per_segment import (
    buyer_league,
    rank_movers,
    rank_progression,
    segment_standings,
    seller_group_subtotals,
)
from leafleague.plans.leagues.what_if import (
    cutoff_sensitivity,
    late_row_rank_shift,
    restated_ranks,
    unvalued_lot_impact,
)

__all__ = [
    "buyer_league",
    "cutoff_sensitivity",
    "dimension_leagues",
    "garden_buyer_league",
    "grade_garden_league",
    "late_row_rank_shift",
    "rank_movers",
    "rank_progression",
    "restated_ranks",
    "sale_top_gardens",
    "season_pivot",
    "segment_standings",
    "seller_group_subtotals",
    "unvalued_lot_impact",
]
