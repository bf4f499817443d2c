"""Readings over time: a regular hourly series per place, and how the daily report changed as rows arrived."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolith.functions.columns import epoch_to_utc, file_stem, kelvin_to_celsius, parse_ntz, utc_day

MEASURES = ("temp", "pressure", "pm2_5")
HOUR = 3600
BLOCK = 30 * 24 * HOUR      # readings of one place and measure are put in order for this many seconds at a time


def _current_values(weather: DataFrame, air: DataFrame) -> DataFrame:
    """``location, measure, dt, value``: the latest ingested value that is not NULL."""
    key = [file_stem("path").alias("location"), F.col("dt").cast("bigint").alias("dt"),
           parse_ntz("ingested_at").alias("at"), "ingestion_id"]
    rows = weather.select(*key, F.col("main.temp").cast("double").alias("temp"),
                          F.col("main.pressure").cast("double").alias("pressure")).unionByName(
        air.select(*key, F.col("components.pm2_5").cast("double").alias("pm2_5")), allowMissingColumns=True)
    latest = rows.groupBy("location", "dt").agg(
        *[F.max(F.when(F.col(m).isNotNull(), F.struct("at", "ingestion_id", m)))[m].alias(m) for m in MEASURES])
    return latest.unpivot(["location", "dt"], list(MEASURES), "measure", "value").where("value is not null")


def hourly_series(weather: DataFrame, air: DataFrame, max_gap: timedelta = timedelta(hours=6)) -> DataFrame:
    """One row per place and full UTC hour at which temperature, pressure or fine particles are known.

    An hour without a reading of its very second lies on the straight line between the readings around it, if these
    are at most ``max_gap`` apart. ``measured`` counts the measures that were read at that second.

    Each reading answers for the hours from its own second up to the next reading. Blocks of time are worked on apart,
    so one place's long history is spread over many tasks; a block also sees the readings within ``max_gap`` after it.
    """
    gap = int(max_gap.total_seconds())
    length = max(BLOCK, gap)
    block = F.floor(F.col("dt") / length)
    into = F.col("dt") - block * length
    seen = _current_values(weather, air).withColumn(
        "block", F.explode(F.when(into <= gap, F.array(block, block - 1)).otherwise(F.array(block))))
    following = Window.partitionBy("location", "measure", "block").orderBy("dt")
    pairs = seen.withColumns({"next_dt": F.lead("dt").over(following), "next_value": F.lead("value").over(following)}).where(
        F.col("block") == block)
    first = F.ceil(F.col("dt") / HOUR) * HOUR
    last = F.when(F.col("next_dt") - F.col("dt") <= gap, F.col("next_dt") - 1).otherwise(F.col("dt"))
    hours = pairs.withColumn("at", F.explode(F.when(first <= last, F.sequence(first, last, F.lit(HOUR).cast("bigint")))))
    share = (F.col("at") - F.col("dt")) / (F.col("next_dt") - F.col("dt"))
    value = F.when(F.col("at") == F.col("dt"), F.col("value")).otherwise(
        F.col("value") + share * (F.col("next_value") - F.col("value")))
    return hours.withColumn("value", value).groupBy("location", "at").agg(
        *[F.max(F.when(F.col("measure") == m, F.col("value"))).alias(m) for m in MEASURES],
        F.count_if(F.col("at") == F.col("dt")).cast("int").alias("measured"),
    ).select("location", epoch_to_utc("at").alias("hour"), *MEASURES, "measured")


AVERAGED = {"temp": "avg_temperature", "pm2_5": "pm2_5", "aqi": "air_quality_index"}


def report_history(weather: DataFrame, air: DataFrame) -> DataFrame:
    """Each place-day's report as it stood after every date on which rows arrived for it.

    A version holds from ``version_date`` until ``next_date`` (NULL: to this day) and covers all rows that had arrived
    by then. As in the daily report, a reading weighs as often as pollution records share its second, and the other way round.

    Rows are first reduced to sums per second and arrival date. What an arrival changes in its second's share of the
    report is then added up along the dates, so no version goes through the earlier rows again.
    """
    key = [file_stem("path").alias("location"), F.col("dt").cast("bigint").alias("dt"),
           parse_ntz("ingested_at").cast("date").alias("version_date")]
    rows = weather.select(
        *key, F.lit(1).alias("readings"), F.lit(0).alias("records"), kelvin_to_celsius("main.temp").alias("temp"),
        F.col("rain.1h").cast("double").alias("rain")).unionByName(
        air.select(*key, F.lit(0).alias("readings"), F.lit(1).alias("records"), F.col("components.pm2_5").cast("double").alias("pm2_5"),
                   F.col("main.aqi").cast("double").alias("aqi")), allowMissingColumns=True)
    measures = ("temp", "rain", "pm2_5", "aqi")
    totals = [f"{kind}_{m}" for m in measures for kind in ("sum", "n")]
    arrivals = rows.groupBy("location", "dt", "version_date").agg(
        F.sum("readings").alias("readings"), F.sum("records").alias("records"), F.max("rain").alias("max_rain"),
        *[F.coalesce(F.sum(m), F.lit(0.0)).alias(f"sum_{m}") for m in measures], *[F.count(m).alias(f"n_{m}") for m in measures])

    second = Window.partitionBy("location", "dt").orderBy("version_date")
    so_far = second.rowsBetween(Window.unboundedPreceding, 0)
    state = arrivals.withColumns({f"all_{c}": F.sum(c).over(so_far) for c in ("readings", "records", *totals)})
    weight = {m: F.greatest("all_records", F.lit(1)) if m in ("temp", "rain") else F.col("all_readings") for m in measures}
    state = state.withColumns({c: F.col(f"all_{c}") * weight[c.split("_", 1)[1]] for c in totals})
    changes = state.withColumns({c: F.col(c) - F.coalesce(F.lag(c).over(second), F.lit(0)) for c in totals})

    place_day = ["location", "recorded_day"]
    by_date = changes.groupBy("location", utc_day("dt").alias("recorded_day"), "version_date").agg(
        F.max("max_rain").alias("max_rain"), *[F.sum(c).alias(c) for c in ("readings", *totals)])
    dates = Window.partitionBy(*place_day).orderBy("version_date")
    until = dates.rowsBetween(Window.unboundedPreceding, 0)
    versions = by_date.withColumns({
        "next_date": F.lead("version_date").over(dates), "max_rain": F.max("max_rain").over(until),
        **{c: F.sum(c).over(until) for c in ("readings", *totals)}}).where("readings > 0")
    average = {name: F.when(F.col(f"n_{m}") > 0, F.col(f"sum_{m}") / F.col(f"n_{m}")).alias(name) for m, name in AVERAGED.items()}
    return versions.select(*place_day, "version_date", "next_date", average["avg_temperature"],
                           F.when(F.col("n_rain") > 0, F.col("sum_rain")).alias("rain"), "max_rain",
                           average["pm2_5"], average["air_quality_index"])
