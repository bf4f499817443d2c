"""Bring all layers up to date with new raw rows by redoing only what they touch.

A place-day is touched when a new reading falls on it, or a new pollution record at the second of one of its readings.

- Bronze and typed silver tables get the rows they lack. These are found by comparing what the touched readings give with what is stored
  of them, so a run that stopped halfway, or is repeated, adds nothing twice.
- ``weather_rich``, the daily report and the training table are stored by UTC day. Days with touched places are rewritten: their other
  places as stored, the touched ones computed anew from silver. The label of a place's reported day before a touched one looks ahead to it,
  so that day is labelled again too.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from aerolith.functions.columns import file_stem, parse_ntz, surrogate_key, utc_day
from aerolith.plans import bronze
from aerolith.plans.chain import builtin_models, register, run_chain
from aerolith.plans.lake import Lake

STAMPS = ("staged_id", "staged_at")
BY_DAY = {"weather_rich": "to_date(recorded_at)", "daily_general_report": "recorded_day", "rain_prediction": "recorded_day"}


class DailyLake(Lake):
    """A lake that stores the tables of BY_DAY in one partition for each UTC day, so that single days can be replaced."""

    def write(self, df: DataFrame, layer: str, table: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
        if table not in BY_DAY:
            return super().write(df, layer, table, partition_by)
        by_day = df.withColumn("day", F.expr(BY_DAY[table])).hint("rebalance", "day")
        by_day.write.mode("overwrite").partitionBy("day").parquet(self.path(layer, table))
        return self.read(layer, table)

    def read(self, layer: str, table: str) -> DataFrame:
        return self.by_day(layer, table).drop("day") if table in BY_DAY else super().read(layer, table)

    def by_day(self, layer: str, table: str) -> DataFrame:
        return super().read(layer, table)

    def replace_days(self, rows: DataFrame, layer: str, table: str) -> None:
        """Replace the days that ``rows`` (with their ``day``) cover, and no others."""
        (rows.hint("rebalance", "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("day").parquet(self.path(layer, table)))


def _reading_id(path: Column | str = "path") -> Column:
    return surrogate_key(file_stem(path), F.col("dt").cast("bigint"))


def _add_missing(lake: Lake, layer: str, table: str, wanted: DataFrame, stored: DataFrame) -> None:
    """Append the rows of ``wanted`` that ``stored`` lacks, each as often as it lacks them; stamps don't count."""
    columns = [c for c in wanted.columns if c not in STAMPS]
    missing = wanted.select(columns).exceptAll(stored.select(columns))
    stamps = wanted.select(*STAMPS).limit(1)        # the same on every row
    target = lake.read(layer, table).columns
    missing = missing.join(F.broadcast(stamps)).select(*target).checkpoint()
    if not missing.isEmpty():
        missing.write.mode("append").parquet(lake.path(layer, table))


def _among(df: DataFrame, keys: DataFrame, *columns: Column) -> DataFrame:
    """Rows of ``df`` whose ``columns`` equal a row of ``keys``."""
    names = [f"_key{i}" for i in range(len(columns))]
    return df.withColumns(dict(zip(names, columns))).join(keys.toDF(*names), names, "left_semi").drop(*names)


def _add_rows(lake: Lake, raw: DataFrame, ids: DataFrame, stage, run_id: str, run_time: datetime, typed: dict[str, str]) -> None:
    """Add what readings with these ``ids`` lack in the bronze tables and in the ``typed`` silver ones (with their key column)."""
    # used for every table below: the whole history is searched for them once
    affected = _among(raw, ids, _reading_id()).checkpoint()
    parents = affected.select(F.concat("path", F.lit("-"), F.col("dt").cast("string")).alias("parent")).distinct().checkpoint()
    staged = stage(affected, run_id, run_time)

    def of_readings(table: str) -> DataFrame:
        rows = lake.read("bronze", table)
        parent = F.col("parent_id") if "parent_id" in rows.columns else F.concat("path", F.lit("-"), "dt")
        return _among(rows, parents, parent)

    for table, wanted in staged.items():
        _add_missing(lake, "bronze", table, wanted, of_readings(table))
    register({table: of_readings(table) for table in staged})
    models = [m for m in builtin_models() if m.name in typed]
    for name, wanted in run_chain(lake.spark, models, lake=None).items():
        _add_missing(lake, "silver", name, wanted, _among(lake.read("silver", name), ids, F.col(typed[name])))


def _replace_places(lake: DailyLake, layer: str, table: str, computed: DataFrame, touched: DataFrame) -> None:
    """Store ``computed`` in place of the ``touched`` place-days, leaving all others as they are."""
    computed = computed.withColumn("day", F.expr(BY_DAY[table]))
    stored = lake.by_day(layer, table).join(F.broadcast(touched.select("day").distinct()), "day", "left_semi")
    others = stored.join(touched, ["location", "day"], "left_anti")
    lake.replace_days(others.unionByName(computed).checkpoint(), layer, table)


def refresh_changed_days(weather: DataFrame, air: DataFrame, lake: DailyLake, since: datetime, run_id: str,
                         run_time: datetime) -> DataFrame:
    """Add the raw rows ingested at or after ``since`` to all layers; returns the report of the place-days they touch.

    ``weather`` and ``air`` hold all raw rows, old and new; the layers hold at least what a full refresh makes of the old ones.
    Afterwards every table equals a full refresh of all rows, apart from the stamps. ``is_new`` tells place-days without any
    old reading. Without new rows nothing is written and the result is empty.
    """
    is_new = parse_ntz("ingested_at") >= F.lit(since).cast("timestamp_ntz")
    ids = [raw.where(is_new).select(_reading_id().alias("reading")).distinct().checkpoint() for raw in (weather, air)]
    _add_rows(lake, weather, ids[0], bronze.stage_weather, run_id, run_time,
              {"weather_parsed": "weather_id", "weather__weather_parsed": "parent_id"})
    _add_rows(lake, air, ids[1], bronze.stage_air_pollution, run_id, run_time, {"air_pollution_parsed": "air_pollution_id"})

    place_day = [file_stem("path").alias("location"), utc_day("dt").alias("day")]
    either = ids[0].unionAll(ids[1]).distinct()
    days = _among(weather, either, _reading_id()).groupBy(*place_day).agg(F.lit(True).alias("touched"))
    old = weather.where(~is_new).select(*place_day).distinct().withColumn("old", F.lit(True))
    touched = days.join(old, ["location", "day"], "left").select("location", "day", F.isnull("old").alias("is_new")).checkpoint()
    keys = touched.select("location", "day")

    def of_days(table: str) -> DataFrame:
        return _among(lake.read("silver", table), keys, F.col("location"), F.to_date("recorded_at"))

    readings = of_days("weather_parsed")
    register({"weather_parsed": readings, "air_pollution_parsed": of_days("air_pollution_parsed"),
              "weather__weather_parsed": _among(
                  lake.read("silver", "weather__weather_parsed"), readings.select("weather_id"), F.col("parent_id"))})
    models = {m.name: m for m in builtin_models()}
    for layer, table in (("silver", "weather_rich"), ("gold", "daily_general_report")):
        computed = run_chain(lake.spark, [models[table]], lake=None)[table]
        _replace_places(lake, layer, table, computed, keys)

    # labels look ahead to a place's next reported day, so the reported day before a touched one changes with it
    report = _among(lake.read("gold", "daily_general_report"), keys.select("location").distinct(), F.col("location"))
    following = F.lead("touched").over(Window.partitionBy("location").orderBy("day"))
    relabelled = (report.select("location", F.col("recorded_day").alias("day"))
                  .join(keys.withColumn("touched", F.lit(True)), ["location", "day"], "left").withColumn("following", following)
                  .where("touched or following").select("location", "day").checkpoint())
    register({"daily_general_report": report})
    labelled = run_chain(lake.spark, [models["rain_prediction"]], lake=None)["rain_prediction"]
    labelled = _among(labelled, relabelled, F.col("location"), F.col("recorded_day"))
    _replace_places(lake, "ml", "rain_prediction", labelled, relabelled)

    report = lake.by_day("gold", "daily_general_report")
    return report.join(touched, ["location", "day"]).select(*[c for c in report.columns if c != "day"], "is_new")
