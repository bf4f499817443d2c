"""Catching up with a history API: recorded answers against live-style calls, and stopped runs that resume."""

import json
from datetime import date, datetime

from aerolith import jobs
from aerolith.plans.lake import Lake

RUN = datetime(2026, 1, 9)
HISTORY = "path string, dt bigint, ingestion_id string, ingested_at string"


class PageServer:
    """Answers one request after the other from recorded pages, as the recorded server did."""

    def __init__(self, pages):
        self.pages = sorted(pages, key=lambda p: p[4])
        self.asked = {}

    def get(self, endpoint, lat, lon, start, end):
        page = next((p for p in self.pages if p[:3] == (endpoint, lat, lon) and p[4] >= start), None)
        if page is None or page[3] > end:
            return 200, '{"list": []}'
        turn = self.asked[start, end, page] = self.asked.get((start, end, page), -1) + 1
        return page[5][min(turn, len(page[5]) - 1)]


class FailingServer:
    """Made-up hourly records, 30 to a page; the key is rejected from ``broken_from`` on."""

    def __init__(self, broken_from=None):
        self.broken_from = broken_from

    def get(self, endpoint, lat, lon, start, end):
        first = -(-start // 3600) * 3600
        if self.broken_from and first >= self.broken_from:
            return 401, "{}"
        return 200, json.dumps({"list": [{"dt": t, "source": "api", "main": {"aqi": 2, "temp": 280.5}}
                                         for t in range(first, end + 1, 3600)[:30]]})


def test_nightly_run_extends_the_report_and_repeats(spark, data_dir, scratch):
    folder = str(data_dir / "odd")
    before = jobs.daily_general_report(spark, folder)
    root = str(scratch / "lake")
    first = {(r.location, r.recorded_day): r for r in jobs.nightly_run(spark, folder, lake_root=root).collect()}
    fetched = jobs.resume_history_fetch(spark, folder)
    new_days = {(r[0], r[1]) for r in fetched.where("endpoint = 'weather'").selectExpr(
        "location", "to_date(timestamp_seconds(dt))").distinct().collect()}
    old = {(r.location, r.recorded_day): r for r in before.collect()}
    assert new_days and set(first) == set(old) | new_days
    touched = {(r[0], r[1]) for r in fetched.selectExpr("location", "to_date(timestamp_seconds(dt))").distinct().collect()}
    assert all(str(first[key].avg_temperature)[:10] == str(old[key].avg_temperature)[:10] for key in set(old) - touched)


def test_compacted_history_holds_every_record(spark, data_dir, scratch):
    folder, root = str(data_dir / "odd"), str(scratch / "lake")
    for _ in range(2):      # the second run replaces the first one's files
        rows = jobs.compact_raw_history(spark, folder, root).collect()
    weather = jobs.table(spark, folder, "weather_hourly")
    assert sum(r.records for r in rows if r.endpoint == "weather") == weather.count()
    assert sum(r.old_files for r in rows if r.endpoint == "weather") == weather.select("path").distinct().count()
    back = spark.read.parquet(f"{root}/raw/weather_compact.parquet").drop("file_day")
    assert back.exceptAll(weather).count() == 0


def test_refetched_place_days_are_stored_and_others_kept(spark, scratch):
    from aerolith.operators import quality

    root = str(scratch / "files")
    rows = [("raw/weather/2025-12-01/a.json", 1, "r1", "2025-12-02T00:00:00"),
            ("raw/weather/2025-12-01/a.json", 2, "r1", "2025-12-02T00:00:00"),
            ("raw/weather/2025-12-01/a.json", 1, "r2", "2025-12-03T00:00:00"),
            ("raw/weather/2025-12-02/a.json", 9, "r1", "2025-12-02T00:00:00")]
    quality.replace_place_days(quality.current_files(spark.createDataFrame(rows, HISTORY)), root)
    again = [("raw/weather/2025-12-01/a.json", 5, "r3", "2025-12-04T00:00:00")]
    quality.replace_place_days(quality.current_files(spark.createDataFrame(again, HISTORY)), root)
    assert sorted((r.dt, r.ingestion_id) for r in spark.read.parquet(root).collect()) == [(5, "r3"), (9, "r1")]


def test_a_refetch_leaves_the_files_of_other_places_alone(spark, scratch):
    from aerolith.operators import quality

    root = scratch / "files"

    def store(rows):
        quality.replace_place_days(quality.current_files(spark.createDataFrame(rows, HISTORY)), str(root))

    def files():
        return {p: p.read_bytes() for p in root.rglob("part-*.parquet")}

    store([(f"raw/weather/2025-12-0{day}/{place}.json", dt, "r1", "2025-12-09T00:00:00")
           for day in (1, 2) for place in "abcdefghijklmnopqrstuvwxyz" for dt in (1, 2)])
    before = files()
    assert len(before) < 10     # not one for each of the 52 place-days
    store([("raw/weather/2025-12-01/b.json", 7, "r2", "2025-12-10T00:00:00")])
    assert before.items() <= files().items()
    rows = {(r.day.day, r.location, r.dt) for r in quality.stored_place_days(spark, str(root)).collect()}
    assert rows == {(day, place, dt) for day in (1, 2) for place in "abcdefghijklmnopqrstuvwxyz" for dt in (1, 2)
                    if (day, place) != (1, "b")} | {(1, "b", 7)}
