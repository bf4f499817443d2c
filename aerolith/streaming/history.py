"""Follow a history API: fetch every window of a plan as it arrives, and go on after a stop where the last run ended.

Each micro-batch of windows is fetched and stored in folders named after its id. A batch that is repeated after a
stop replaces its folders, and a batch never reads what earlier ones stored. Overlapping windows may store a record
more than once; :func:`read_fetched_history` returns each record once, in its latest received form.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aerolith.functions.columns import floor_to_day
from aerolith.operators.catch_up import WINDOW, Fetch, window_outcomes
from aerolith.sources import api

RECORD = ("endpoint", "location", "lat", "lon", "dt")
FIELDS = {"temp": (("main", "temp"), False), "rain": (("rain", "1h"), False), "aqi": (("main", "aqi"), True),
          "pm2_5": (("components", "pm2_5"), False)}


def start_history_fetch(plan: DataFrame, fetch: Fetch, root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Fetch each arriving window ``endpoint, location, lat, lon, req_start, req_end`` from 00:00:00 UTC of its first day on.

    ``fetch`` turns windows into attempts, as in :mod:`aerolith.operators.catch_up`. A page that is never delivered ends its
    window, which is then listed by :func:`read_unfinished_windows`; other windows go on.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        windows = batch.select("endpoint", "location", "lat", "lon", floor_to_day("req_start").alias("req_start"), "req_end").distinct()
        attempts = fetch(windows).persist()     # read for the records and for the windows that ended early
        try:
            ended = window_outcomes(windows, attempts)
            found = api.records(attempts, keep=(*WINDOW, "request_id", "received_at")).withColumn("dt", api.record_dt())
            found = found.where(F.col("dt").between(F.col("window_start"), F.col("req_end")))
            fields = [api.number(api.field("rec", path), whole).alias(name) for name, (path, whole) in FIELDS.items()]
            placed = found.select(*WINDOW, "dt", F.struct("received_at", "request_id", *fields).alias("v")).join(
                ended.select(*WINDOW, "location"), list(WINDOW))
            latest = placed.groupBy(*RECORD).agg(F.max("v").alias("v"))
            latest.write.mode("overwrite").parquet(f"{root}/records/batch={batch_id}")
            ended.where("gave_up").drop("gave_up").write.mode("overwrite").parquet(f"{root}/unfinished_windows/batch={batch_id}")
        finally:
            attempts.unpersist()

    return (plan.writeStream.queryName("history_fetch").option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).foreachBatch(run).start())


def read_fetched_history(spark: SparkSession, root: str) -> DataFrame:
    """Every record fetched so far, once."""
    stored = spark.read.parquet(f"{root}/records").groupBy(*RECORD).agg(F.max("v").alias("v"))
    return stored.select(*RECORD, *[F.col(f"v.{name}").alias(name) for name in FIELDS])


def read_unfinished_windows(spark: SparkSession, root: str) -> DataFrame:
    """Windows that ended early because a page was never delivered."""
    return spark.read.parquet(f"{root}/unfinished_windows").drop("batch")
