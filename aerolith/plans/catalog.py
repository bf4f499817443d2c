"""Expose the Parquet tables of a folder (a layer) to SQL models under their file stems."""

from __future__ import annotations

import logging
import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from aerolith.plans.lake import list_entries

log = logging.getLogger(__name__)

REPORT_SCHEMA = StructType([
    StructField("table_name", StringType()),
    StructField("rows", LongType()),
    StructField("n_columns", IntegerType()),
])


class UnreadableTable(RuntimeError):
    pass


def stem(entry: str) -> str:
    return entry[: -len(".parquet")] if entry.endswith(".parquet") else entry


def import_tables(spark: SparkSession, folder: str, names: list[str] | None = None,
                  strict: bool = False) -> DataFrame:
    """Register every readable table of ``folder`` under its stem and report what was loaded.

    An unreadable table is skipped with a warning, or fails the import in strict mode.
    Row counts come from one job over all tables (Parquet answers counts from footers).
    """
    loaded: list[tuple[str, DataFrame]] = []
    for entry in list_entries(spark, folder):
        name = stem(entry)
        if names is not None and name not in names:
            continue
        try:
            df = spark.read.parquet(f"{folder.rstrip('/')}/{entry}")
            df.createOrReplaceTempView(name)
            loaded.append((name, df))
        except Exception as exc:  # any read failure makes the table unreadable
            if strict:
                raise UnreadableTable(f"table {name!r} in {folder} is unreadable: {exc}") from exc
            warnings.warn(f"skipping unreadable table {name!r}: {exc}", stacklevel=2)
            log.warning("skipping unreadable table %s: %s", name, exc)
    if not loaded:
        return spark.createDataFrame([], REPORT_SCHEMA)
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows", F.lit(len(df.columns)).cast("int").alias("n_columns")
        )
        for name, df in loaded
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
