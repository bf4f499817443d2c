"""Cost report periods and mapping; sketch accuracy against exact answers."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from aerolith import jobs
from aerolith.operators import costs, sketches

COST_DDL = "UsageDate date, ResourceId string, ResourceType string, Cost double, Currency string"


def export(spark, rows):
    return spark.createDataFrame([(d, "id", t, c, "EUR") for d, t, c in rows], COST_DDL)


def test_period_totals_and_empty_periods(spark):
    e = export(spark, [(date(2025, 10, 1), "microsoft.storage/storageaccounts", 1.0),
                       (date(2025, 12, 14), "microsoft.databricks/workspaces", 2.0),
                       (date(2025, 12, 14), "microsoft.databricks/workspaces", 2.0),
                       (date(2025, 12, 20), "microsoft.sql/servers", -0.5)])
    row = costs.period_totals(e, as_of=date(2025, 12, 21)).first()
    assert (row.total_cost, row.development_cost, row.development_cost_without_databricks, row.running_cost) == (
        4.5, 5.0, 1.0, -0.5)
    assert costs.period_totals(e, as_of=date(2025, 12, 15)).first().running_cost == 0.0


def test_unmapped_resource_type_fails(spark):
    e = export(spark, [(date(2025, 10, 1), "microsoft.unknown/thing", 1.0)])
    with pytest.raises(Exception, match="unmapped"):
        costs.resource_categories(e).collect()


def test_category_order_positions(spark):
    e = export(spark, [(date(2025, 10, 1), "microsoft.datafactory/factories", 1.0),
                       (date(2025, 10, 1), "microsoft.web/sites", 1.0)])
    got = {r.Resource: r.position for r in costs.category_order(e, order=("ADF", "ADLS")).collect()}
    assert got == {"ADF": 1, "Others": None}


def test_distinct_places_are_exact_for_small_counts(spark, data_dir):
    d = str(data_dir / "sf0.01")
    approx = jobs.approx_distinct_places_per_day(spark, d)
    h = jobs.hourly_completeness(spark, d).groupBy("endpoint", "day").agg(F.count(F.lit(1)).alias("exact"))
    bad = approx.join(h, ["endpoint", "day"]).where(F.col("places") != F.col("exact"))
    assert bad.count() == 0


def test_quantiles_are_values_with_bounded_rank_error(spark, data_dir):
    d = str(data_dir / "sf0.01")
    air = jobs.table(spark, d, "air_hourly")
    got = {r.location: r for r in sketches.pollutant_quantiles(air).collect()}
    values = air.select(F.regexp_extract("path", r"([^/]+)\.json$", 1).alias("location"),
                        F.col("components.pm2_5").alias("v")).where("v IS NOT NULL").toPandas()
    for location, group in values.groupby("location"):
        vs = sorted(group.v)
        n = len(vs)
        for q, field in ((0.5, "pm2_5_p50"), (0.9, "pm2_5_p90"), (0.99, "pm2_5_p99")):
            value = getattr(got[location], field)
            assert value in vs
            ranks = [i + 1 for i, v in enumerate(vs) if v == value]
            assert min(abs(r - q * n) for r in ranks) <= max(1, 0.01 * n) + 1
