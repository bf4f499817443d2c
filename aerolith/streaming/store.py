"""Exactly-once merging of micro-batches into day-partitioned tables.

Structured Streaming replays a micro-batch after a failure with the same batch id. Each
stateful stream here therefore:

1. writes the batch's partial results to ``<root>/partials/batch=<id>/day=<d>/bucket=<b>``,
   with ``overwrite`` on that batch's folder, so a replay replaces instead of appending;
2. recomputes the target table only for the (day, bucket) slices the batch touched, from
   all partials of those slices (partition pruning reads just those folders);
3. replaces those partitions of the target with dynamic partition overwrite.

``bucket`` is a hash of the grouping entity (a place, or coordinates) into a fixed number
of slices, so a batch of late records for a few places rewrites a few slices of a day,
not the whole day. Every step is idempotent, so a restart from the checkpoint neither loses
nor double counts rows, and the work per batch grows with what it touches, not with history.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DAY = "day"
BUCKET = "bucket"
DEFAULT_BUCKETS = 64


def bucket_of(*cols, buckets: int = DEFAULT_BUCKETS) -> F.Column:
    """Stable slice number of an entity (place, coordinates) in [0, buckets)."""
    return F.pmod(F.xxhash64(*cols), F.lit(buckets)).cast("int")


class DayPartitionedStore:
    """Partials and the merged table of one stream, under one root folder."""

    def __init__(self, root: str, name: str = "partials"):
        self.root = root.rstrip("/")
        self.name = name

    @property
    def partials(self) -> str:
        return f"{self.root}/{self.name}"

    @property
    def table(self) -> str:
        return f"{self.root}/table"

    def write_partials(self, df: DataFrame, batch_id: int) -> list:
        """Store one batch's partial rows (with ``day`` and ``bucket``); returns the slices touched.

        The slice list is bounded by calendar days times buckets, whatever the batch size.
        """
        slices = [(r[0], r[1]) for r in df.select(DAY, BUCKET).distinct().collect()]
        # a slice is written by one task where it fits (one file, not one per task); AQE
        # splits a slice that is too large
        (df.hint("rebalance", DAY, BUCKET).write.mode("overwrite").partitionBy(DAY, BUCKET)
         .parquet(f"{self.partials}/batch={batch_id}"))
        return slices

    def read_partials(self, spark: SparkSession, slices: list) -> DataFrame | None:
        try:
            df = spark.read.option("basePath", self.partials).parquet(self.partials)
        except AnalysisException:
            return None
        return df.where(in_slices(slices)).drop("batch")

    def replace_days(self, merged: DataFrame) -> None:
        """Replace the (day, bucket) partitions present in ``merged``; others stay as they are."""
        (merged.hint("rebalance", DAY, BUCKET).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(DAY, BUCKET).parquet(self.table))

    def read_table(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.table)


def in_slices(slices: list) -> F.Column:
    """Predicate on the partition columns only, so Spark prunes folders instead of reading them."""
    by_day: dict = {}
    for day, bucket in slices:
        by_day.setdefault(day, []).append(bucket)
    cond = F.lit(False)
    for day, buckets in by_day.items():
        cond = cond | ((F.col(DAY) == F.lit(day)) & F.col(BUCKET).isin(buckets))
    return cond


def merge_batch(store: DayPartitionedStore, partial: Callable[[DataFrame], DataFrame],
                merge: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function: ``partial`` reduces a batch, ``merge`` combines partials."""

    def run(batch: DataFrame, batch_id: int) -> None:
        reduced = partial(batch).persist()  # listed and written: compute the batch once
        try:
            slices = store.write_partials(reduced, batch_id)
        finally:
            reduced.unpersist()
        if not slices:
            return
        rows = store.read_partials(batch.sparkSession, slices)
        if rows is not None:
            store.replace_days(merge(rows))

    return run
