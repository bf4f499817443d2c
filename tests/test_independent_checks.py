"""Jobs without a SQL statement, checked by exact round trips and brute-force walks."""

import json

import pytest
from pyspark.sql import functions as F

from aerolith import jobs

LEAVES = {
    "clouds__all": ("clouds", "all", "int"), "main__feels_like": ("main", "feels_like", "double"),
    "main__humidity": ("main", "humidity", "int"), "main__pressure": ("main", "pressure", "int"),
    "main__temp": ("main", "temp", "double"), "main__temp_max": ("main", "temp_max", "double"),
    "main__temp_min": ("main", "temp_min", "double"), "rain__1h": ("rain", "1h", "double"),
    "wind__deg": ("wind", "deg", "int"), "wind__gust": ("wind", "gust", "double"),
    "wind__speed": ("wind", "speed", "double"),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_bronze_text_reads_back_exactly(spark, data_dir, folder):
    d = str(data_dir / folder)
    raw = jobs.table(spark, d, "weather_hourly").withColumn("__row", F.monotonically_increasing_id())
    from aerolith.plans import bronze

    staged = bronze.stage(raw, "weather", "r", jobs.DEFAULT_RUN_TIME, bronze.WEATHER_EXPECTED,
                          key_columns=("path", "dt"))
    root = staged["weather"]
    assert root.count() == raw.count()
    # every text cell, cast back, equals the stored value of the same raw row
    back = root.select("__row", *[F.col(n).cast(k).alias(n) for n, (_, _, k) in LEAVES.items()],
                       F.col("dt").cast("bigint").alias("dt"))
    src = raw.select("__row", *[F.col(f"`{s}`.`{leaf}`").cast(k).alias(n) for n, (s, leaf, k) in LEAVES.items()],
                     "dt")
    assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0
    n_elements = raw.select(F.coalesce(F.size("weather"), F.lit(0)).alias("n")).where("n > 0").agg(
        F.sum("n")).first()[0]
    assert staged["weather__weather"].count() == (n_elements or 0)


def _walk(node, table, prefix, row_filled, tables, children, parent_id, endpoint):
    """Brute-force definition: objects recurse, arrays become child tables, the rest are leaves."""
    if isinstance(node, dict):
        for key, value in node.items():
            path = prefix + (key,)
            if isinstance(value, dict):
                _walk(value, table, path, row_filled, tables, children, parent_id, endpoint)
            elif isinstance(value, list):
                child = f"{table}__{'__'.join(path)}"
                for pos, element in enumerate(value):
                    value_text = None if isinstance(element, (dict, list)) else _text(element)
                    children.append((endpoint, child, parent_id, pos, value_text))
                    element_key = f"{parent_id}-{pos}"
                    if isinstance(element, dict):
                        filled = {}
                        _walk(element, child, (), filled, tables, children, element_key, endpoint)
                        for c, f in filled.items():
                            tables.setdefault((endpoint, child, c), 0)
                            tables[(endpoint, child, c)] += f
                    elif not isinstance(element, list):
                        tables.setdefault((endpoint, child, "value"), 0)
                        tables[(endpoint, child, "value")] += element is not None
            else:
                name = "__".join(path)
                row_filled[name] = row_filled.get(name, 0) + (value is not None)


def _text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return v
    return str(v)


def brute_force(pages):
    tables, children = {}, []
    for p in pages:
        if p["http_status"] != 200:
            continue
        try:
            doc = json.loads(p["body"], parse_float=str)
        except ValueError:
            continue
        if not isinstance(doc, dict) or not isinstance(doc.get("list"), list):
            continue
        for rec in doc["list"]:
            if not isinstance(rec, dict):
                continue
            dt = rec.get("dt")
            key = f"{p['request_id']}-{dt}" if isinstance(dt, int) and not isinstance(dt, bool) else None
            filled = {}
            _walk(rec, p["endpoint"], (), filled, tables, children, key, p["endpoint"])
            for c, f in filled.items():
                tables.setdefault((p["endpoint"], p["endpoint"], c), 0)
                tables[(p["endpoint"], p["endpoint"], c)] += f
    return tables, children


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_discovered_tables_and_child_rows_match_a_brute_force_walk(spark, data_dir, folder):
    d = str(data_dir / folder)
    pages = [r.asDict() for r in jobs.table(spark, d, "api_pages").collect()]
    tables, children = brute_force(pages)
    got = {(r.endpoint, r.table_name, r.column_name): r.filled for r in jobs.discover_schema(spark, d).collect()}
    assert got == tables
    rows = sorted((r.endpoint, r.table_name, r.parent_id, r.pos, r.value)
                  for r in jobs.api_child_rows(spark, d).collect())
    expected = sorted(children, key=lambda t: tuple("" if x is None else str(x) for x in t))
    rows = sorted(rows, key=lambda t: tuple("" if x is None else str(x) for x in t))
    assert [r[:4] for r in rows] == [e[:4] for e in expected]
    assert rows == expected
