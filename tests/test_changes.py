"""Partial refresh: only touched place-days are redone, and every layer then equals a full one."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from aerolith import jobs
from aerolith.plans.changes import STAMPS, DailyLake
from aerolith.plans.pipeline import refresh_all_layers
from tests.compare import diff

TABLES = [("bronze", "weather"), ("bronze", "weather__weather"), ("bronze", "air_pollution"), ("silver", "weather_parsed"),
          ("silver", "weather__weather_parsed"), ("silver", "air_pollution_parsed"), ("silver", "weather_rich"),
          ("gold", "daily_general_report"), ("ml", "rain_prediction")]
SINCE, RUN_TIME = datetime(2025, 12, 15), datetime(2026, 1, 1)


def rows(lake, layer, table):
    df = lake.read(layer, table)
    return df.drop(*STAMPS).toPandas()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_layer_equals_a_full_refresh_and_a_second_run_changes_nothing(spark, data_dir, scratch, folder):
    d = str(data_dir / folder)
    weather, air = (jobs.table(spark, d, t) for t in ("weather_hourly", "air_hourly"))
    full = DailyLake(spark, str(scratch / "full"))
    refresh_all_layers(spark, weather, air, full, "all", RUN_TIME)
    expected = {t: rows(full, *t) for t in TABLES}
    lake = DailyLake(spark, str(scratch / "lake"))
    first = jobs.refresh_changed_days(spark, d, SINCE, "first", RUN_TIME, lake.root).toPandas()
    for table in TABLES:
        assert diff(rows(lake, *table), expected[table]) is None, table
    again = jobs.refresh_changed_days(spark, d, SINCE, "second", RUN_TIME, lake.root)
    assert diff(again.toPandas(), first) is None
    for table in TABLES:
        assert diff(rows(lake, *table), expected[table]) is None, table
    assert lake.read("bronze", "weather").where("staged_id = 'second'").isEmpty()

    is_new = F.col("ingested_at").cast("timestamp_ntz") >= F.lit(SINCE).cast("timestamp_ntz")
    key = [F.regexp_extract("path", r"([^/]*?)(\.json)?$", 1).alias("location"), "dt"]
    new = {tuple(r) for r in weather.where(is_new).select(*key).unionAll(air.where(is_new).select(*key)).collect()}
    touched, old = set(), set()
    for r in weather.select(*key, F.date_from_unix_date(F.floor(F.col("dt") / 86400).cast("int")).alias("day"), is_new.alias("n")).collect():
        touched |= {(r.location, r.day)} if (r.location, r.dt) in new else set()
        old |= set() if r.n else {(r.location, r.day)}
    assert {(r.location, r.recorded_day, bool(r.is_new)) for r in first.itertuples()} == {(*t, t not in old) for t in touched}
