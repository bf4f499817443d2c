"""Silver tables in buckets join on the reading key without a shuffle, and hold the same rows."""

import re

import pytest
from pyspark.sql import functions as F

from aerolith import jobs
from aerolith.plans import chain, pipeline
from aerolith.plans.lake import BucketedLake


@pytest.fixture()
def lake(spark, data_dir, scratch):
    report = jobs.refresh_bucketed_layers(spark, str(data_dir / "sf0.001"), lake_root=str(scratch), buckets=4)
    return BucketedLake(spark, str(scratch), pipeline.READING_KEYS, 4), report


def exchanges_below_join(df) -> int:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan
    return len(re.findall(r"Exchange hashpartitioning", plan[plan.index("SortMergeJoin"):]))


def test_joins_on_the_reading_key_need_no_shuffle(spark, lake):
    models = {m.name: m.sql for m in chain.builtin_models()}
    stored, _ = lake
    chain.register({name: stored.read("silver", name) for name in pipeline.READING_KEYS})
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)      # as with tables too large to broadcast
    try:
        assert exchanges_below_join(spark.sql(models["weather_rich"])) == 0
        assert exchanges_below_join(spark.sql(models["daily_general_report"])) == 0
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_same_rows_as_plain_tables_and_in_a_new_session(spark, data_dir, lake):
    stored, report = lake
    plain = jobs.daily_general_report(spark, str(data_dir / "sf0.001"))
    keys = ["location", "recorded_day", F.round("rain", 6), "max_temperature", "min_temperature"]      # sums differ in their last digit
    assert sorted(map(str, report.select(keys).collect())) == sorted(map(str, plain.select(keys).collect()))
    rows = stored.read("silver", "weather_rich").count()
    spark.sql(f"DROP TABLE {stored.table_name('silver', 'weather_rich')}")      # forgets the table, keeps its files
    assert stored.read("silver", "weather_rich").count() == rows
    assert stored.attach("silver", "weather_rich").count() == rows
    assert spark.catalog.tableExists(stored.table_name("silver", "weather_rich"))


def test_a_larger_history_gets_more_buckets_not_larger_ones(spark, data_dir, scratch, monkeypatch):
    from aerolith.plans import lake as lakes

    folder = str(data_dir / "sf0.001")
    monkeypatch.setattr(lakes, "ROWS_PER_BUCKET", 50)
    jobs.refresh_bucketed_layers(spark, folder, lake_root=str(scratch))
    readings = jobs.table(spark, folder, "weather_hourly").count()
    stored = spark.read.parquet(f"{scratch}/silver/weather_parsed.parquet")
    assert stored.count() == readings
    assert max(r["count"] for r in stored.groupBy(F.input_file_name()).count().collect()) < 2 * 50
