"""Operating-cost report over a cloud cost export.

Rows are projected to ``Date, Cost, Resource`` where ``Resource`` is one of four
presentation categories; a resource type outside the mapping fails the job. Periods are
inclusive date ranges; a row belongs to every period that contains it, so all period
sums come out of one pass.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, StringType, StructField, StructType

from aerolith.functions import map_strict

# Cloud resource type -> presentation category (the ten types the export contains).
RESOURCE_CATEGORIES = {
    "microsoft.compute/disks": "Databricks",
    "microsoft.web/sites": "Others",
    "microsoft.network/publicipaddresses": "Databricks",
    "microsoft.compute/virtualmachines": "Databricks",
    "microsoft.operationalinsights/workspaces": "Others",
    "microsoft.network/natgateways": "Databricks",
    "microsoft.datafactory/factories": "ADF",
    "microsoft.sql/servers": "Others",
    "microsoft.storage/storageaccounts": "ADLS",
    "microsoft.databricks/workspaces": "Databricks",
}
# Presentation order of the categories.
CATEGORY_ORDER = ("ADLS", "ADF", "Databricks", "Others")

DEVELOPMENT = (date(2025, 10, 1), date(2025, 12, 14))
RUNNING_FROM = date(2025, 12, 15)
EXCLUDED_CATEGORY = "Databricks"

COST_SCHEMA = StructType([
    StructField("UsageDate", DateType()),
    StructField("ResourceId", StringType()),
    StructField("ResourceType", StringType()),
    StructField("Cost", DoubleType()),
    StructField("Currency", StringType()),
])


def read_cost_csv(spark: SparkSession, path: str) -> DataFrame:
    """A cost export CSV with a header, read with a fixed schema (no inference pass)."""
    return spark.read.schema(COST_SCHEMA).option("header", True).option("mode", "FAILFAST").csv(path)


def project(export: DataFrame) -> DataFrame:
    """``Date``, ``Cost`` and the mapped ``Resource`` category of every export row."""
    return export.select(
        F.col("UsageDate").cast("date").alias("Date"),
        F.col("Cost").cast("double").alias("Cost"),
        map_strict("ResourceType", RESOURCE_CATEGORIES, "resource type").alias("Resource"),
    )


def periods(as_of: date) -> dict[str, tuple[date | None, date | None, str | None]]:
    """Reporting periods: name -> (first day, last day, excluded category), all inclusive."""
    return {
        "total": (None, None, None),
        "development": (DEVELOPMENT[0], DEVELOPMENT[1], None),
        "development_without_databricks": (DEVELOPMENT[0], DEVELOPMENT[1], EXCLUDED_CATEGORY),
        "running": (RUNNING_FROM, as_of - timedelta(days=1), None),
    }


def _in_period(lo, hi, excluded) -> F.Column:
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (F.col("Date") >= F.lit(lo))
    if hi is not None:
        cond = cond & (F.col("Date") <= F.lit(hi))
    if excluded is not None:
        cond = cond & (F.col("Resource") != F.lit(excluded))
    return cond


def position(order=CATEGORY_ORDER) -> F.Column:
    """1-based place of ``Resource`` in ``order``; NULL when absent."""
    pos = F.array_position(F.array(*[F.lit(c) for c in order]), F.col("Resource")).cast("int")
    return F.when(pos > 0, pos)


def period_totals(export: DataFrame, as_of: date) -> DataFrame:
    """One row: total, development, development without Databricks, running; empty is 0."""
    p = periods(as_of)
    rows = project(export)
    names = {
        "total": "total_cost",
        "development": "development_cost",
        "development_without_databricks": "development_cost_without_databricks",
        "running": "running_cost",
    }
    return rows.agg(*[
        F.coalesce(F.sum(F.when(_in_period(*p[k]), F.col("Cost"))), F.lit(0.0)).alias(v) for k, v in names.items()
    ])


def daily_by_category(export: DataFrame, lo: date | None = None, hi: date | None = None) -> DataFrame:
    """Cost per day and category within [lo, hi] (the whole export by default)."""
    rows = project(export).where(_in_period(lo, hi, None))
    return rows.groupBy("Date", "Resource").agg(F.sum("Cost").alias("cost")).select(
        "Date", "Resource", position().alias("position"), "cost"
    )


def report(export: DataFrame, as_of: date) -> DataFrame:
    """Cost per period, day and category, with the category's position and the period total."""
    p = periods(as_of)
    tags = F.filter(
        F.array(*[F.when(_in_period(*bounds), F.lit(name)) for name, bounds in p.items()]),
        lambda x: x.isNotNull(),
    )
    tagged = project(export).select("Date", "Resource", "Cost", F.explode(tags).alias("period"))
    daily = tagged.groupBy("period", "Date", "Resource").agg(F.sum("Cost").alias("cost"))
    # at most four rows: one per period
    totals = daily.groupBy("period").agg(F.sum("cost").alias("period_cost"))
    return daily.join(F.broadcast(totals), "period").select(
        "period", "Date", "Resource", position().alias("position"), "cost", "period_cost"
    )


def category_order(export: DataFrame, order=CATEGORY_ORDER) -> DataFrame:
    """Each category's total with its 1-based position in a caller-given order."""
    return project(export).groupBy("Resource").agg(F.sum("Cost").alias("cost")).select(
        "Resource", position(order).alias("position"), "cost"
    )


def resource_categories(export: DataFrame) -> DataFrame:
    """Each distinct resource type with its category and row count; unmapped types fail."""
    counts = export.groupBy("ResourceType").agg(F.count(F.lit(1)).alias("rows"))
    mapped = counts.select(
        "ResourceType", map_strict("ResourceType", RESOURCE_CATEGORIES, "resource type").alias("Resource"), "rows"
    )
    # the filter reads the category, so the check also runs for a count of the rows
    return mapped.where(F.length("Resource") > 0)
