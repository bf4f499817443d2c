"""Rewrite raw history from one small file per place and day into few large files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolith.functions import file_stem, folder_day
from aerolith.plans.lake import Lake
from aerolith.session import unique_path
from aerolith.sources.places import swap_in


def _fingerprint(df: DataFrame) -> tuple:
    """Number of rows and an order-free checksum over all their fields."""
    return tuple(df.agg(F.count("*"), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))).first())


def compact(raw: DataFrame, lake: Lake, name: str) -> DataFrame:
    """Write ``raw`` in large files by folder day (column ``file_day``) and return what was written.

    The new files are written beside those of an earlier table of this name and take its place only once
    every record has been found in them. The earlier table is kept under another name.
    """
    spark, path = raw.sparkSession, lake.path("raw", name)
    new = unique_path(lake.path("raw", "compacting"), name)
    (raw.withColumn("file_day", folder_day("path")).hint("rebalance", "file_day")
     .write.partitionBy("file_day").parquet(new))
    if _fingerprint(spark.read.parquet(new).select(*raw.columns)) != _fingerprint(raw):
        raise RuntimeError(f"{new} does not hold the same records as the history it was made from")
    swap_in(spark, new, path)
    return spark.read.parquet(path)


def contents(compacted: dict[str, DataFrame]) -> DataFrame:
    """Records, places, original files and times per endpoint and day of compacted tables."""
    out = None
    for endpoint, df in compacted.items():
        files = df.groupBy(F.lit(endpoint).alias("endpoint"), F.col("file_day").alias("day"), "path").agg(
            F.count("*").alias("n"), F.min("dt").alias("lo"), F.max("dt").alias("hi"))
        out = files if out is None else out.unionByName(files)
    return out.groupBy("endpoint", "day").agg(
        F.sum("n").alias("records"), F.countDistinct(file_stem("path")).alias("places"), F.count("path").alias("old_files"),
        F.min("lo").cast("bigint").alias("first_dt"), F.max("hi").cast("bigint").alias("last_dt"))
