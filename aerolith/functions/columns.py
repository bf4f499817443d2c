"""Column expressions for times, keys, file paths and category mappings.

Epoch seconds are turned into zoneless UTC timestamps with interval arithmetic on
``TIMESTAMP_NTZ``, so results never depend on ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
SECONDS_PER_DAY = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _sql_fn(name: str, *args: Column) -> Column:
    """A SQL function with no DataFrame wrapper, applied to columns."""
    return F.call_function(name, *args)


def epoch_to_utc(dt: Column | str) -> Column:
    """Epoch seconds to a zoneless timestamp holding the UTC wall time."""
    return F.expr(EPOCH_NTZ) + F.make_dt_interval(secs=_col(dt).cast("bigint").cast("decimal(18,6)"))


def utc_day(dt: Column | str) -> Column:
    """UTC calendar date of epoch seconds."""
    return F.date_from_unix_date(F.floor(_col(dt) / SECONDS_PER_DAY).cast("int"))


def local_day(dt: Column | str, zone: str) -> Column:
    """Calendar date of epoch seconds in an IANA time zone (daylight saving included)."""
    if zone.upper() in ("UTC", "Z", "GMT", "ETC/UTC"):
        return utc_day(dt)
    return F.to_date(F.convert_timezone(F.lit("UTC"), F.lit(zone), epoch_to_utc(dt)))


def floor_to_day(epoch: Column | str) -> Column:
    """Epoch seconds floored to 00:00:00 UTC of their day."""
    return F.floor(_col(epoch) / SECONDS_PER_DAY).cast("bigint") * SECONDS_PER_DAY


def day_start_epoch(day: Column | str) -> Column:
    """Epoch second of 00:00:00 UTC on a date."""
    return F.unix_date(_col(day)).cast("bigint") * SECONDS_PER_DAY


def day_end_epoch(day: Column | str) -> Column:
    """Epoch second of 23:59:59 UTC on a date."""
    return day_start_epoch(day) + (SECONDS_PER_DAY - 1)


def local_epoch(day: Column | str, zone: str) -> Column:
    """Epoch second at which a date begins in an IANA time zone."""
    begin = F.convert_timezone(F.lit(zone), F.lit("UTC"), _col(day).cast("timestamp_ntz"))
    return F.floor(utc_epoch_micros(begin) / 1_000_000).cast("bigint")


def parse_ntz(text: Column | str) -> Column:
    """ISO-8601 text (microseconds allowed) to a zoneless timestamp; malformed text raises."""
    return _col(text).cast("timestamp_ntz")


def utc_epoch_micros(ts: Column | str) -> Column:
    """Microseconds since the epoch of a zoneless timestamp read as UTC."""
    t = _col(ts)
    day_seconds = F.hour(t) * 3600 + F.minute(t) * 60
    micros = (F.extract(F.lit("SECOND"), t) * 1_000_000).cast("bigint")
    return (F.unix_date(F.to_date(t)).cast("bigint") * SECONDS_PER_DAY + day_seconds) * 1_000_000 + micros


def hours_between(later_ntz: Column | str, epoch_seconds: Column | str) -> Column:
    """Fractional hours from epoch seconds to a zoneless UTC timestamp."""
    return (utc_epoch_micros(later_ntz) - _col(epoch_seconds).cast("bigint") * 1_000_000) / 3.6e9


DEFAULT_TIMESTAMP_PATTERN = "yyyy-MM-dd HH:mm:ss"


def parse_timestamp(text: Column | str, pattern: str = DEFAULT_TIMESTAMP_PATTERN) -> Column:
    """Text in a configurable pattern to a zoneless timestamp (NULL when it does not match)."""
    return F.to_timestamp_ntz(_col(text), F.lit(pattern))


def format_timestamp(ts: Column | str, pattern: str = DEFAULT_TIMESTAMP_PATTERN) -> Column:
    """A timestamp rendered as text in a configurable pattern."""
    return F.date_format(_col(ts), pattern)


def timestamp_to_epoch(ts: Column | str) -> Column:
    """Whole epoch seconds of a zoneless timestamp read as UTC (``unix_seconds`` rejects NTZ)."""
    return F.floor(utc_epoch_micros(ts) / 1_000_000).cast("bigint")


def day_bounds(ts: Column | str) -> tuple[Column, Column]:
    """00:00:00 and 23:59:59 of a zoneless timestamp's day, both zoneless."""
    start = F.to_date(_col(ts)).cast("timestamp_ntz")
    return start, start + F.make_dt_interval(secs=F.lit(SECONDS_PER_DAY - 1))


def kelvin_to_celsius(c: Column | str) -> Column:
    return _col(c).cast("double") - 273.15


def file_stem(path: Column | str) -> Column:
    """The file name of a path without a final ``.json``: the whole stem, hyphens and accents kept."""
    return F.regexp_replace(F.substring_index(_col(path), "/", -1), r"\.json$", "")


def folder_day(path: Column | str) -> Column:
    """The ``yyyy-MM-dd`` folder just above the file, as a date (NULL when it is not a date)."""
    segment = F.element_at(F.split(_col(path), "/"), -2)
    return F.when(
        segment.rlike(r"^\d{4}-\d{2}-\d{2}$"),
        F.try_to_timestamp(segment, F.lit("yyyy-MM-dd")).cast("timestamp_ntz").cast("date"),
    )


def surrogate_key(*parts: Column | str) -> Column:
    """Parts joined by hyphens; NULL when any part is NULL (unlike ``concat_ws``)."""
    cols: list[Column] = []
    for i, p in enumerate(parts):
        if i:
            cols.append(F.lit("-"))
        cols.append(_col(p).cast("string"))
    return F.concat(*cols)


def location_slug(name: Column | str) -> Column:
    """File-name slug of a place: spaces to underscores, then lower case."""
    return F.lower(F.translate(_col(name), " ", "_"))


def map_strict(value: Column | str, mapping: Mapping[str, str], what: str = "value") -> Column:
    """Map values through a fixed table; a value outside it (NULL included) fails the job."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    mapped = F.try_element_at(F.create_map(*pairs), _col(value))
    # element_at on a NULL key is NULL, so NULL input is reported as unmapped too.
    message = F.concat(F.lit(f"unmapped {what}: "), F.coalesce(_col(value), F.lit("NULL")))
    return F.when(_col(value).isNotNull() & mapped.isNotNull(), mapped).otherwise(F.raise_error(message))
