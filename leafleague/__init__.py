"""League tables and market analytics for tea auctions, built on Apache Spark."""

from leafleague.functions.seasons import Period
from leafleague.segments import STANDARD_SEGMENTS, Segment
from leafleague.session import build_session
from leafleague.sources.tables import Source

__all__ = ["STANDARD_SEGMENTS", "Period", "Segment", "Source", "build_session"]
