"""Hand-computed cases for the pipeline's semantic decisions."""

from datetime import date, datetime

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from aerolith.functions import epoch_to_utc, file_stem, local_day, location_slug, map_strict, utc_day
from aerolith.plans import pipeline

RUN = ("test-run", datetime(2026, 1, 2, 3, 4, 5))

WEATHER_DDL = (
    "path string, dt bigint, "
    "main struct<temp:double,feels_like:double,temp_min:double,temp_max:double,pressure:int,humidity:int>, "
    "wind struct<speed:double,deg:int,gust:double>, clouds struct<all:int>, rain struct<`1h`:double>, "
    "weather array<struct<id:int,main:string,description:string,icon:string>>, "
    "source string, ingestion_id string, ingested_at string"
)
AIR_DDL = (
    "path string, main struct<aqi:int>, "
    "components struct<co:double,no:double,no2:double,o3:double,so2:double,pm2_5:double,pm10:double,nh3:double>, "
    "dt bigint, source string, ingestion_id string, ingested_at string"
)


def reading(place, dt, temp=280.15, rain=None, deg=0, conditions=(("Clouds", "few clouds"),)):
    return (
        f"raw/weather/2025-01-01/{place}.json", dt,
        (temp, temp, temp, temp, 1000, 50), (1.0, deg, None), (10,), None if rain is None else (rain,),
        [(800, m, d, "01d") for m, d in conditions], "test", "test-run-1", "2025-01-02T00:00:00.000001",
    )


def pollution(place, dt, aqi=2):
    return (f"raw/air_pollution/2025-01-01/{place}.json", (aqi,), (1.0,) * 8, dt, "test", "test-run-1",
            "2025-01-02T00:00:00.000001")


def build(spark, weather_rows, air_rows, last="rain_prediction"):
    weather = spark.createDataFrame(weather_rows, WEATHER_DDL)
    air = spark.createDataFrame(air_rows, AIR_DDL)
    return pipeline.build_tables(spark, weather, air, *RUN, last)


def test_report_day_is_utc_and_folder_day_is_local(spark):
    row = spark.range(1).select(
        utc_day(F.lit(1764543600)).alias("utc"), local_day(F.lit(1764543600), "Europe/Madrid").alias("madrid"),
        epoch_to_utc(F.lit(1764543600)).alias("ts"),
    ).first()
    assert row.utc == date(2025, 11, 30)
    assert row.madrid == date(2025, 12, 1)
    assert row.ts == datetime(2025, 11, 30, 23, 0, 0)


def test_whole_file_stem_is_the_place(spark):
    rows = spark.createDataFrame([("raw/weather/2025-01-01/north-port.json",), ("a/b/south-port.json",),
                                  ("abfss://x@y/raw/weather/2025-01-01/vila_ó.json",)], "path string")
    assert [r[0] for r in rows.select(file_stem("path")).collect()] == ["north-port", "south-port", "vila_ó"]


def test_kelvin_conversion_uses_doubles(spark):
    t = build(spark, [reading("p", 0, temp=280.15)], [], "weather_parsed")
    assert t["weather_parsed"].first().avg_temperature == 7.0


def test_malformed_number_fails_the_run(spark):
    bronze = spark.createDataFrame([Row(**{c: None for c in (
        "clouds__all", "dt", "ingested_at", "ingestion_id", "main__feels_like", "main__humidity", "main__pressure",
        "main__temp", "main__temp_max", "main__temp_min", "path", "rain__1h", "source", "wind__deg", "wind__gust",
        "wind__speed", "staged_id", "staged_at")})], schema=", ".join(f"{c} string" for c in (
        "clouds__all", "dt", "ingested_at", "ingestion_id", "main__feels_like", "main__humidity", "main__pressure",
        "main__temp", "main__temp_max", "main__temp_min", "path", "rain__1h", "source", "wind__deg", "wind__gust",
        "wind__speed", "staged_id", "staged_at")))
    bronze = bronze.withColumn("main__humidity", F.lit("abc")).withColumn("dt", F.lit("1"))
    bronze.createOrReplaceTempView("weather")
    from aerolith.plans.chain import builtin_models, run_model
    model = next(m for m in builtin_models() if m.name == "weather_parsed")
    with pytest.raises(Exception):
        run_model(spark, model, None).collect()


def test_collapsed_name_and_description_are_independent_maxima(spark):
    t = build(spark, [reading("p", 0, conditions=(("Rain", "light rain"), ("Mist", "mist")))], [], "weather_rich")
    row = t["weather_rich"].first()
    assert (row.weather_name, row.weather_description) == ("Rain", "mist")


def test_repeated_pollution_rows_multiply_rain(spark):
    t = build(spark, [reading("p", 0, rain=1.0)], [pollution("p", 0), pollution("p", 0)], "daily_general_report")
    assert t["daily_general_report"].first().rain == 2.0


def test_day_without_rain_field_has_null_rain(spark):
    row = build(spark, [reading("p", 0)], [], "daily_general_report")["daily_general_report"].first()
    assert row.rain is None and row.max_rain is None


def test_directions_are_averaged_arithmetically(spark):
    t = build(spark, [reading("p", 0, deg=350), reading("p", 3600, deg=10)], [], "daily_general_report")
    assert t["daily_general_report"].first().degrees == 180.0


def test_pollution_hour_without_reading_is_absent(spark):
    t = build(spark, [reading("p", 0)], [pollution("p", 0, aqi=1), pollution("p", 7200, aqi=5)],
              "daily_general_report")
    assert t["daily_general_report"].first().air_quality_index == 1.0


def test_empty_condition_array_keeps_the_reading(spark):
    t = build(spark, [reading("p", 0, conditions=())], [], "weather_rich")
    assert t["weather__weather"].count() == 0
    row = t["weather_rich"].first()
    assert row.weather_name is None


def test_next_row_labels_across_gaps_and_last_row_is_dry(spark):
    day = 86400
    rows = [reading("p", 0, rain=0.1), reading("p", 2 * day, rain=3.0), reading("p", 2 * day + 3600, rain=3.0)]
    out = {r.recorded_day: r.rain_prediction for r in build(spark, rows, [])["rain_prediction"].collect()}
    assert out == {date(1970, 1, 1): "moderate", date(1970, 1, 3): "dry"}


@pytest.mark.parametrize("total,peak,label", [
    (0.5, 0.5, "dry"), (3.0, 2.5, "light"), (8.0, 7.5, "moderate"), (8.0, 7.625, "intense"), (None, None, "dry"),
])
def test_class_boundaries(spark, total, peak, label):
    day = 86400
    second = [reading("p", day, rain=peak)] if total is not None else [reading("p", day)]
    if total is not None and total != peak:
        second.append(reading("p", day + 3600, rain=total - peak))
    out = build(spark, [reading("p", 0)] + second, [])["rain_prediction"].orderBy("recorded_day").first()
    assert out.rain_prediction == label


def test_slug_and_strict_mapping(spark):
    df = spark.createDataFrame([("Vila Cobababa-Sur Ó",)], "name string")
    assert df.select(location_slug("name")).first()[0] == "vila_cobababa-sur_ó"
    bad = spark.createDataFrame([("x",)], "t string")
    with pytest.raises(Exception, match="unmapped"):
        bad.select(map_strict("t", {"a": "A"})).collect()


def test_current_report_counts_each_reading_once(spark, data_dir):
    import pandas as pd

    from aerolith import jobs
    from aerolith.operators import quality

    d = str(data_dir / "odd")
    for name in ("weather_hourly", "air_hourly"):
        raw = jobs.table(spark, d, name)
        latest = quality.latest_copies(raw).toPandas()
        everything = raw.toPandas()
        stem = everything.path.str.rsplit("/", n=1).str[-1].str.replace(r"\.json$", "", regex=True)
        keys = pd.DataFrame({"s": stem, "dt": everything.dt, "t": pd.to_datetime(everything.ingested_at),
                             "i": everything.ingestion_id})
        best = keys.sort_values(["t", "i"]).groupby(["s", "dt"]).tail(1)
        assert len(latest) == len(best)
        got = set(zip(latest.path.str.rsplit("/", n=1).str[-1].str.replace(r"\.json$", "", regex=True),
                      latest.dt, latest.ingestion_id))
        assert got == set(zip(best.s, best.dt, best.i))
    report = jobs.daily_report_current(spark, d)
    assert report.count() == jobs.daily_general_report(spark, d).count()


def test_timestamp_helpers_are_zone_free(spark):
    from aerolith.functions import day_bounds, format_timestamp, parse_timestamp, timestamp_to_epoch

    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2025-12-01 01:02:03",)], "t string")
        ts = parse_timestamp("t")
        lo, hi = day_bounds(ts)
        row = df.select(timestamp_to_epoch(ts).alias("e"), format_timestamp(lo, "yyyy-MM-dd'T'HH:mm:ss").alias("lo"),
                        hi.alias("hi")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert row.e == 1764550923
    assert row.lo == "2025-12-01T00:00:00"
    assert row.hi == datetime(2025, 12, 1, 23, 59, 59)


def test_cost_csv_is_read_with_a_fixed_schema(spark, scratch):
    from aerolith.operators import costs

    path = scratch / "costs.csv"
    path.write_text("UsageDate,ResourceId,ResourceType,Cost,Currency\n"
                    "2025-10-02,/sub/x,microsoft.storage/storageaccounts,1.250000,EUR\n"
                    "2025-12-20,/sub/y,microsoft.databricks/workspaces,-0.5,EUR\n")
    export = costs.read_cost_csv(spark, str(path))
    assert [f.dataType.typeName() for f in export.schema.fields] == ["date", "string", "string", "double", "string"]
    row = costs.period_totals(export, date(2026, 1, 1)).first()
    assert (row.total_cost, row.development_cost, row.running_cost) == (0.75, 1.25, -0.5)


@pytest.mark.parametrize("name", ["weather_parsed", "daily_general_report", "bucket_by_day", "late_arrivals",
                                  "resume_ingestion", "request_plan"])
def test_results_do_not_depend_on_the_session_time_zone(spark, data_dir, name):
    from aerolith import jobs

    d = str(data_dir / "sf0.001")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = getattr(jobs, name)(spark, d).collect()
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        shifted = getattr(jobs, name)(spark, d).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert sorted(map(tuple, utc), key=str) == sorted(map(tuple, shifted), key=str)
