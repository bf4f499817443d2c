"""Request planning, resuming, geocoding and raw writes."""

import json
from datetime import date, datetime

import pytest

PLACES_DDL = "search_name string, name string, country_code string, lat double, lon double"
HISTORY_DDL = "path string, dt bigint, ingestion_id string, ingested_at string"


def history(spark, rows):
    return spark.createDataFrame(rows, HISTORY_DDL)


def test_upsert_of_current_readings_is_idempotent(spark, data_dir, scratch):
    from aerolith import jobs
    from aerolith.operators import quality

    weather = jobs.table(spark, str(data_dir / "sf0.001"), "weather_hourly")
    root = str(scratch / "current")
    expected = quality.dedup_latest(weather)
    n_first = quality.upsert_current_readings(spark, weather.where("dt < 1760000000"), root).count()
    n_second = quality.upsert_current_readings(spark, weather, root).count()
    assert n_first < n_second == expected.count()
    again = quality.upsert_current_readings(spark, weather, root)
    assert again.exceptAll(expected).count() == 0 and expected.exceptAll(again).count() == 0


def _reading(ingested_at, run, temp):
    return ("raw/weather/2025-12-01/a.json", 100, (temp,), None, ingested_at, run)


def test_an_older_run_that_arrives_late_changes_only_copies(spark, scratch):
    from aerolith.operators import quality

    ddl = ("path string, dt bigint, main struct<temp: double>, rain struct<`1h`: double>, ingested_at string, "
           "ingestion_id string")
    newer = spark.createDataFrame([_reading("2025-12-05T00:00:00", "run-2", 280.0)], ddl)
    older = spark.createDataFrame([_reading("2025-12-02T00:00:00", "run-1", 270.0)] * 2, ddl)
    root = str(scratch / "current")
    quality.upsert_current_readings(spark, newer, root)
    for _ in range(2):
        row = quality.upsert_current_readings(spark, older, root).first()
        assert (row.temp, row.ingestion_id, row.copies) == (280.0, "run-2", 3)


def test_an_unmapped_resource_type_fails_a_count_too(spark):
    from aerolith.operators import costs

    export = spark.createDataFrame([("made.up/type",)], "ResourceType string")
    with pytest.raises(Exception, match="unmapped resource type"):
        costs.resource_categories(export).count()


def test_stored_tables_of_two_runs_stay_readable(spark, data_dir):
    from aerolith import jobs

    first = jobs.run_sql_model(spark, str(data_dir / "sf0.001"))
    second = jobs.run_sql_model(spark, str(data_dir / "odd"))
    assert first.count() > 0 and second.count() > 0
    assert set(first.inputFiles()).isdisjoint(second.inputFiles())


def test_a_reading_from_before_1970_keeps_its_place_and_key(spark):
    from aerolith.plans.chain import builtin_models

    spark.createDataFrame([("800", "Clear", "clear", "01d", "raw/weather/1969-12-31/a-b.json--3600", "r", "2025-12-01")],
                          "id string, main string, description string, icon string, parent_id string, staged_id string, "
                          "staged_at string").createOrReplaceTempView("weather__weather")
    sql = next(m.sql for m in builtin_models() if m.name == "weather__weather_parsed")
    row = spark.sql(sql).first()
    assert (row.location, row.dt, row.parent_id) == ("a-b", "-3600", "a-b--3600")


STAMPED = "endpoint string, day date, location string, record string, source string, ingestion_id string, ingested_at timestamp_ntz"
