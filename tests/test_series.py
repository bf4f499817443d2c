"""Hourly series and report versions on rows worked out by hand."""

from datetime import date, timedelta

from aerolith.operators.series import BLOCK, hourly_series, report_history

WEATHER = "path string, dt bigint, main struct<temp double, pressure int>, rain struct<`1h` double>, ingestion_id string, ingested_at string"
AIR = "path string, dt bigint, main struct<aqi int>, components struct<pm2_5 double>, ingestion_id string, ingested_at string"
FILE = "raw/x/2025-12-01/alpha.json"


def reading(dt, temp, day="02", rain=None, run="r"):
    return FILE, dt, (temp, None), (rain,), run, f"2025-12-{day}T00:00:00"


def test_gaps_are_bridged_across_blocks_up_to_the_limit(spark):
    edge = 600 * BLOCK      # the next block of work begins here
    rows = [reading(edge - 3600, 10.0), reading(edge + 7200, 40.0), reading(edge + 7200, 5.0, day="01"), reading(edge + 7200, None, day="03"),
            reading(edge + 7200 + 6 * 3600 + 1, 0.0), reading(edge - 90000, 1.0), reading(edge - 90000, 1.0)]
    out = hourly_series(spark.createDataFrame(rows, WEATHER), spark.createDataFrame([], AIR))
    seconds = "timestampdiff(SECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', hour)"
    got = {r.at - edge: (r.temp, r.measured) for r in out.selectExpr(f"{seconds} AS at", "temp", "measured").collect()}
    assert got == {-90000: (1.0, 1), -3600: (10.0, 1), 0: (20.0, 0), 3600: (30.0, 0), 7200: (40.0, 1)}
    wide = hourly_series(spark.createDataFrame(rows, WEATHER), spark.createDataFrame([], AIR), timedelta(seconds=2 * BLOCK))
    assert wide.count() == (90000 + 7200 + 6 * 3600) // 3600 + 1


def test_report_versions_follow_arrivals(spark):
    dt = 1764547200
    weather = [reading(dt, 283.15, "02", rain=1.0), reading(dt + 60, 293.15, "04")]
    air = [(FILE, dt, (2,), (5.0,), "r", f"2025-12-{day}T10:00:00") for day in ("01", "03", "03")]
    got = report_history(spark.createDataFrame(weather, WEATHER), spark.createDataFrame(air, AIR)).orderBy("version_date").collect()
    assert [(r.version_date.day, r.next_date and r.next_date.day) for r in got] == [(2, 3), (3, 4), (4, None)]
    assert [r.rain for r in got] == [1.0, 3.0, 3.0] and [r.max_rain for r in got] == [1.0] * 3
    assert [round(r.avg_temperature, 6) for r in got] == [10.0, 10.0, 12.5]      # three pollution records share the first second
    assert {r.pm2_5 for r in got} == {5.0} and got[0].recorded_day == date(2025, 12, 1)
