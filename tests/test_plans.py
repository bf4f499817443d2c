"""Plan guards: jobs stay JVM-side, never pair everything with everything, never window globally."""

import re

import pytest

from aerolith import jobs

JOBS = [
    "stage_bronze_weather", "stage_bronze_conditions", "stage_bronze_air_pollution", "weather_parsed",
    "conditions_parsed", "air_pollution_parsed", "collapse_conditions", "condition_conflicts", "weather_rich",
    "weather_with_pollution", "daily_general_report", "daily_report_current", "next_day_rain", "rain_prediction",
    "rain_label_balance", "pollution_without_weather", "model_preview", "duplicate_readings",
    "dedup_latest_readings", "hourly_completeness", "missing_place_days", "late_arrivals", "ingestion_runs",
    "last_saved_date", "bucket_by_day", "raw_after_refetch", "quarantine_bad_readings",
    "approx_distinct_places_per_day", "approx_pollutant_quantiles", "geocode_places", "place_slug_collisions",
    "request_plan", "resume_ingestion", "ingest_api_history", "source_weather", "source_air_pollution",
    "strict_cast_check", "failed_api_requests", "page_coverage", "api_records_outside_window", "api_child_rows",
    "flatten_api_records", "cost_report", "cost_period_totals", "cost_daily_by_category", "cost_category_order",
    "map_resource_category",
]
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin")


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def plans_of(spark, data_dir, monkeypatch):
    """A function that runs a job and returns the plans of its result and of every table it stores."""
    plans, write = [], jobs.Lake.write

    def recorded(lake, df, *args, **options):
        plans.append(physical_plan(df))
        return write(lake, df, *args, **options)

    monkeypatch.setattr(jobs.Lake, "write", recorded)
    return lambda name: "\n".join([physical_plan(getattr(jobs, name)(spark, str(data_dir / "sf0.001"))), *plans])


def global_windows(plan: str) -> list[str]:
    """Window specs whose first element is an ordering or the frame, i.e. with no partition key."""
    firsts = re.findall(r"windowspecdefinition\(([^,)]*)", plan)
    return [f for f in firsts if f.startswith("specifiedwindowframe") or " ASC" in f or " DESC" in f]


def test_global_window_guard_detects_unpartitioned_windows(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    bad = spark.range(5).withColumn("r", F.row_number().over(Window.orderBy("id")))
    good = spark.range(5).withColumn("r", F.row_number().over(Window.partitionBy(F.col("id") % 2).orderBy("id")))
    assert global_windows(physical_plan(bad))
    assert not global_windows(physical_plan(good))


@pytest.mark.parametrize("name", JOBS)
def test_plan_is_jvm_side_and_partitioned(plans_of, name):
    plan = plans_of(name)
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans {op}"
    assert not global_windows(plan), f"{name} has a window without a partition key"


def test_report_scan_reads_only_needed_columns(plans_of):
    plan = plans_of("daily_general_report")
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "weather_hourly" in line]
    assert scans and all("weather:" not in line and "ingestion_id" not in line for line in scans)
