"""Streaming jobs that incrementally update stored tables as transactions arrive."""

from leafleague.streaming.amendment_match import stream_amendment_match
from leafleague.streaming.clean_lots import stream_dedup_lots
from leafleague.streaming.cutoff_alerts import stream_cutoff_reached
from leafleague.streaming.live_pack import stream_report_pack
from leafleague.streaming.totals import stream_centre_hourly, stream_garden_totals

__all__ = [
    "stream_amendment_match",
    "stream_centre_hourly",
    "stream_cutoff_reached",
    "stream_dedup_lots",
    "stream_garden_totals",
    "stream_report_pack",
]
