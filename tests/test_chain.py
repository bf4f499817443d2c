"""SQL model chains, dry runs and table import."""

import warnings
from datetime import datetime

import pytest

from aerolith.plans.catalog import UnreadableTable, import_tables
from aerolith.plans.chain import Model, ModelFailed, register, run_chain
from aerolith.plans.lake import Lake


def test_later_models_read_earlier_ones_from_storage(spark, scratch):
    register({"src": spark.createDataFrame([(1,), (2,), (3,)], "x int")})
    lake = Lake(spark, str(scratch / "lake"))
    models = [
        Model("doubled", "WITH s AS (SELECT x FROM src) SELECT x * 2 AS y FROM s", "silver"),
        Model("total", "SELECT sum(y) AS total FROM doubled", "gold"),
    ]
    out = run_chain(spark, models, lake)
    assert out["total"].first().total == 12
    assert lake.read("silver", "doubled").count() == 3


def test_first_failure_stops_the_run(spark, scratch):
    lake = Lake(spark, str(scratch / "lake"))
    models = [Model("broken", "SELECT * FROM no_such_table", "silver"), Model("after", "SELECT 1 AS one", "gold")]
    with pytest.raises(ModelFailed, match="broken"):
        run_chain(spark, models, lake)
    assert not lake.exists("gold", "after")


def test_dry_run_writes_nothing(spark, scratch):
    register({"src": spark.createDataFrame([(1,)], "x int")})
    out = run_chain(spark, [Model("m1", "SELECT x FROM src", "silver"), Model("m2", "SELECT x + 1 AS x FROM m1",
                                                                                "gold")], None)
    assert out["m2"].first().x == 2
    assert list(scratch.iterdir()) == []


def test_unreadable_table_is_skipped_or_fails_in_strict_mode(spark, scratch):
    folder = scratch / "layer"
    spark.createDataFrame([(1, "a")], "x int, y string").write.parquet(str(folder / "good.parquet"))
    (folder / "bad.parquet").write_bytes(b"this is not parquet")
    with warnings.catch_warnings(record=True) as caught:
        warnings.simplefilter("always")
        rows = {r.table_name: (r.rows, r.n_columns) for r in import_tables(spark, str(folder)).collect()}
    assert rows == {"good": (1, 2)}
    assert any("bad" in str(w.message) for w in caught)
    assert spark.table("good").count() == 1
    with pytest.raises(UnreadableTable):
        import_tables(spark, str(folder), strict=True)


def test_full_refresh_equals_dry_run(spark, data_dir, scratch):
    from aerolith import jobs

    d = str(data_dir / "sf0.001")
    run_time = datetime(2026, 1, 1)
    written = jobs.refresh_all_layers(spark, d, run_time=run_time, lake_root=str(scratch / "lake"))
    dry = jobs.model_preview(spark, d, run_time=run_time)
    assert written.exceptAll(dry).count() == 0 and dry.exceptAll(written).count() == 0
    lake = Lake(spark, str(scratch / "lake"))
    for layer, name in [("bronze", "weather"), ("bronze", "weather__weather"), ("bronze", "air_pollution"),
                        ("silver", "weather_parsed"), ("silver", "weather_rich"), ("gold", "daily_general_report")]:
        assert lake.exists(layer, name)
    bronze = lake.read("bronze", "weather")
    assert bronze.exceptAll(jobs.stage_bronze_weather(spark, d, run_time=run_time)).count() == 0


def test_quarantined_rows_are_kept_out_of_staging(spark, data_dir, scratch):
    from aerolith import jobs
    from aerolith.plans import pipeline
    from pyspark.sql import functions as F

    d = str(data_dir / "sf0.001")
    weather = jobs.table(spark, d, "weather_hourly")
    # one row made up for the test: humidity outside 0..100
    bad = weather.limit(1).withColumn("main", F.col("main").withField("humidity", F.lit(140)))
    lake = Lake(spark, str(scratch / "lake"))
    pipeline.refresh_all_layers(spark, weather.unionByName(bad), jobs.table(spark, d, "air_hourly"), lake,
                                "q-run", datetime(2026, 1, 1), quarantine=True)
    q = lake.read("bronze", "weather_quarantine").collect()
    assert [r.reason for r in q] == ["bad_humidity"]
    assert lake.read("bronze", "weather").count() == weather.count()
