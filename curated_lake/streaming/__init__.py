"""Structured Streaming jobs over rating delivery lines.

Lines arrive as Parquet files in an inbox folder, in landing order. Every job keeps its
progress in a checkpoint folder and writes through an exactly-once sink, so stopping and
restarting it any number of times, or replaying a batch, neither loses nor repeats lines.
"""

from curated_lake.streaming.corrections import stream_corrections
from curated_lake.streaming.deliveries import (
    DELIVERY_SCHEMA,
    delivery_stream,
    stream_daily_counts,
    stream_land,
    stream_latest,
    stream_route_late,
    stream_refresh,
    stream_windowed_counts,
)
from curated_lake.streaming.silences import silent_titles, stream_silent

__all__ = [
    "DELIVERY_SCHEMA",
    "delivery_stream",
    "silent_titles",
    "stream_corrections",
    "stream_daily_counts",
    "stream_land",
    "stream_latest",
    "stream_refresh",
    "stream_route_late",
    "stream_silent",
    "stream_windowed_counts",
]
