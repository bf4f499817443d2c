"""Scalar column expressions shared by every job.

All of them are built-in Spark expressions, so they stay inside whole-stage code
generation; none depends on the session time zone.
"""

from aerolith.functions.columns import (
    day_bounds,
    day_end_epoch,
    day_start_epoch,
    epoch_to_utc,
    file_stem,
    floor_to_day,
    folder_day,
    format_timestamp,
    hours_between,
    kelvin_to_celsius,
    local_day,
    local_epoch,
    location_slug,
    map_strict,
    parse_ntz,
    parse_timestamp,
    surrogate_key,
    timestamp_to_epoch,
    utc_day,
    utc_epoch_micros,
)

__all__ = [
    "day_bounds",
    "day_end_epoch",
    "day_start_epoch",
    "epoch_to_utc",
    "file_stem",
    "floor_to_day",
    "folder_day",
    "format_timestamp",
    "hours_between",
    "kelvin_to_celsius",
    "local_day",
    "local_epoch",
    "location_slug",
    "map_strict",
    "parse_ntz",
    "parse_timestamp",
    "surrogate_key",
    "timestamp_to_epoch",
    "utc_day",
    "utc_epoch_micros",
]
