"""Recorded API responses: usability, typing, validation, coverage and JSON normalisation.

The responses below are made up for the tests.
"""

from datetime import datetime

import pytest

from aerolith.operators import json_tables

PAGES_DDL = ("request_id bigint, endpoint string, lat double, lon double, req_start bigint, req_end bigint, "
             "http_status int, body string, received_at timestamp_ntz")

DAY = 1764547200  # 2025-12-01 00:00:00 UTC


def body(records):
    import json
    return json.dumps({"cod": "200", "cnt": len(records), "list": records})


def weather_rec(dt, humidity=50, extra=None):
    rec = {"dt": dt, "main": {"temp": 280.0, "feels_like": 279.0, "temp_min": 279.5, "temp_max": 281.0,
                              "pressure": 1010, "humidity": humidity},
           "wind": {"speed": 2.5, "deg": 90}, "clouds": {"all": 40},
           "weather": [{"id": 800, "main": "Clear", "description": "clear sky", "icon": "01d"}]}
    rec.update(extra or {})
    return rec


@pytest.fixture()
def pages(spark):
    t = datetime(2025, 12, 2, 5, 0, 0)
    rows = [
        # first page stops at 01:00; the continuation starts one hour later
        (1, "weather", 1.0, 2.0, DAY, DAY + 86399, 200, body([weather_rec(DAY), weather_rec(DAY + 3600)]), t),
        (2, "weather", 1.0, 2.0, DAY + 7200, DAY + 86399, 200,
         body([weather_rec(DAY + 7200, humidity="n/a", extra={"rain": {"1h": 0.4}, "alerts": [
             {"tags": ["wind", "rain"], "areas": [{"code": 1}, {"code": 2}]}]})]), t),
        (3, "air_pollution", 1.0, 2.0, DAY, DAY + 86399, 429, '{"cod": 429}', t),
        (4, "air_pollution", 1.0, 2.0, DAY, DAY + 86399, 200,
         body([{"dt": DAY, "main": {"aqi": 2}, "components": {"co": 200.5, "no2": 3}},
               {"dt": DAY - 86400 * 3, "main": {"aqi": 1.5}, "components": {}}]), t.replace(hour=6)),
        (5, "weather", 3.0, 4.0, DAY, DAY + 86399, 200, '{"cod": "200", "list": [{"dt": 1', t),
        (6, "weather", 3.0, 4.0, DAY, DAY + 86399, 502, "<html>bad gateway</html>", t),
    ]
    return spark.createDataFrame(rows, PAGES_DDL)


def test_json_tables_discover_every_array(pages):
    counts = {(r.table_name, r.column_name): r.filled for r in json_tables.discovered_columns(pages).collect()}
    assert {t for t, _ in counts} == {"weather", "weather__alerts__areas", "weather__alerts__tags", "weather__weather",
                                      "air_pollution"}      # alerts themselves hold nothing but arrays
    assert counts["weather", "main__humidity"] == 3 and counts["weather", "rain__1h"] == 1
    assert counts["air_pollution", "components__co"] == 1 and ("air_pollution", "components") not in counts
    tags = json_tables.child_rows(pages).where("table_name = 'weather__alerts__tags'").collect()
    assert sorted((r.parent_id, r.pos, r.value) for r in tags) == [(f"2-{DAY + 7200}-0", 0, "wind"), (f"2-{DAY + 7200}-0", 1, "rain")]


def test_records_whose_keys_change_kind(spark):
    """Made-up bodies: an object that is text elsewhere, clashing names, nested arrays, and numbers in odd notations."""
    bodies = ["""{"list": [{"dt": 5, "main": {"temp": 1.50}, "a.b": 1, "it's": true, "none": [], "empty": {}},
                           {"dt": 6, "main": "cold", "a": {"b": 2}, "a__b": null, "x": [1.50, 1e3, [7], {"value": "v", "y": [null]}]}]}""",
              '{"list": [{"dt": 1.0, "MAIN": "x", "x": ["no key"]}, 3]}', '{"list": {"dt": 1}}', '{"list": [', "[" * 100_000, "", None]
    rows = [(i, "e", 200, body) for i, body in enumerate(bodies)] + [(9, "e", 500, bodies[0])]
    pages = spark.createDataFrame(rows, "request_id long, endpoint string, http_status int, body string")
    assert {(r.table_name, r.column_name): r.filled for r in json_tables.discovered_columns(pages).collect()} == {
        ("e", "dt"): 3, ("e", "main__temp"): 1, ("e", "main"): 1, ("e", "MAIN"): 1, ("e", "a.b"): 1, ("e", "a__b"): 1, ("e", "it's"): 1,
        ("e", "value"): 1, ("e__x", "value"): 4, ("e__x__", "value"): 1, ("e__x__y", "value"): 0}
    assert {tuple(r)[1:] for r in json_tables.child_rows(pages).collect()} == {
        ("e__x", "0-6", 0, "1.50"), ("e__x", "0-6", 1, "1e3"), ("e__x", "0-6", 2, None), ("e__x__", "0-6-2", 0, "7"),
        ("e__x", "0-6", 3, None), ("e__x__y", "0-6-3", 0, None), ("e__x", None, 0, "no key")}
    flat = json_tables.root_table(pages).orderBy("request_id", "pos").collect()
    assert [(r.request_id, r.pos, r.main, r["main__temp"], r["a__b"]) for r in flat] == [
        (0, 0, None, "1.50", None), (0, 1, "cold", None, "2"), (1, 0, "x", None, None), (1, 1, None, None, None)]
    assert json_tables.root_table(pages.limit(0)).columns == ["endpoint", "request_id", "pos"]
