"""Streaming versions of staging, de-duplication, reporting and API ingestion.

Each ``start_*`` function takes streaming DataFrames (any file or message source), the
folder to keep results in and a checkpoint location, and returns the running
``StreamingQuery``. Results can be read at any time with the matching ``read_*``.
``buckets`` sets how many place slices a day is split into: size it so a slice of a day
is a comfortable task (the default suits large volumes; small feeds want a few).

- raw weather -> bronze ``weather``: stateless, appended by the file sink (exactly once);
- raw weather -> current reading per (place, second): merged per batch, newest wins;
- raw weather + pollution -> daily report: affected place-days recomputed per batch, so
  records arriving weeks late still update their day;
- API responses -> raw records: the latest response for a record wins.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aerolith.functions import utc_day
from aerolith.operators import ingest, quality
from aerolith.operators.normalize import flatten
from aerolith.plans import bronze
from aerolith.plans.chain import Model, builtin_models
from aerolith.session import strict_sql
from aerolith.streaming.store import DEFAULT_BUCKETS, DayPartitionedStore, bucket_of, merge_batch


def _start(df: DataFrame, name: str, checkpoint: str, trigger: dict | None, fn=None,
           path: str | None = None) -> StreamingQuery:
    writer = df.writeStream.queryName(name).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    if fn is not None:
        return writer.foreachBatch(fn).start()
    return writer.format("parquet").outputMode("append").start(path)


# --- raw -> bronze ------------------------------------------------------------------------

def start_bronze_weather(raw: DataFrame, target: str, checkpoint: str, run_id: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Append every arriving raw weather row to bronze ``weather``; staged_at is the batch time."""
    root = flatten(raw, "weather", expected=bronze.WEATHER_EXPECTED)["weather"]
    staged = root.withColumns({
        "staged_id": F.lit(run_id),
        "staged_at": F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"),
    })
    return _start(staged, "bronze_weather", checkpoint, trigger, path=target)


# --- current reading per place and second -------------------------------------------------

def start_dedup_readings(raw: DataFrame, root: str, checkpoint: str, trigger: dict | None = None,
                         buckets: int = DEFAULT_BUCKETS) -> StreamingQuery:
    """Merge arriving raw weather into the current reading per (place, second)."""
    store = DayPartitionedStore(root)

    def partial(batch: DataFrame) -> DataFrame:
        reduced = quality.dedup_latest(batch)
        # keep the mergeable form: the winner as one struct and the copy count
        return reduced.select(
            "location", "dt",
            F.struct("ingested_at", "ingestion_id", "temp", "rain").alias("v"),
            "copies",
            utc_day("dt").alias("day"),
            bucket_of("location", buckets=buckets).alias("bucket"),
        )

    merge = merge_batch(store, partial, lambda p: quality.merge_latest(p).withColumns(
        {"day": utc_day("dt"), "bucket": bucket_of("location", buckets=buckets)}))
    return _start(raw, "dedup_readings", checkpoint, trigger, fn=merge)


def read_current_readings(spark: SparkSession, root: str) -> DataFrame:
    return DayPartitionedStore(root).read_table(spark).drop("day", "bucket")


# --- daily report -------------------------------------------------------------------------

def _silver(batch: DataFrame, run_id: str, run_time: datetime, kind: str) -> DataFrame:
    spark = batch.sparkSession
    models = {m.name: m for m in builtin_models()}
    if kind == "weather":
        tables = bronze.stage(batch, "weather", run_id, run_time, bronze.WEATHER_EXPECTED)
        model = models["weather_parsed"]
    else:
        tables = bronze.stage_air_pollution(batch, run_id, run_time)
        model = models["air_pollution_parsed"]
    name = "weather" if kind == "weather" else "air_pollution"
    tables[name].createOrReplaceTempView(name)
    with strict_sql(spark):
        return spark.sql(model.sql)


def _report_model() -> Model:
    return next(m for m in builtin_models() if m.name == "daily_general_report")


def start_daily_report(weather: DataFrame, air: DataFrame, root: str, checkpoint: str, run_id: str = "stream",
                       trigger: dict | None = None, buckets: int = DEFAULT_BUCKETS) -> StreamingQuery:
    """Keep ``daily_general_report`` current as weather and pollution records stream in.

    Both streams are unioned into one query (so one checkpoint covers both offsets); each
    batch stores its silver rows by UTC day, and the report is recomputed for exactly the
    place-days' dates the batch touched, with the same SQL model as the batch pipeline.
    """
    w_store = DayPartitionedStore(root, "weather_rows")
    a_store = DayPartitionedStore(root, "air_rows")
    report = DayPartitionedStore(root)
    w_type = F.struct(*[F.col(f"`{c}`") for c in weather.columns])
    a_type = F.struct(*[F.col(f"`{c}`") for c in air.columns])
    w = weather.select(F.lit("weather").alias("kind"), w_type.alias("weather"),
                       F.lit(None).cast(air.schema).alias("air_pollution"))
    a = air.select(F.lit("air_pollution").alias("kind"), F.lit(None).cast(weather.schema).alias("weather"),
                   a_type.alias("air_pollution"))
    a_schema = air.schema

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        run_time = datetime.now(timezone.utc).replace(tzinfo=None)
        days: set = set()
        for kind, store in (("weather", w_store), ("air_pollution", a_store)):
            rows = batch.where(F.col("kind") == kind).select(f"{kind}.*")
            silver = _silver(rows, run_id, run_time, kind).withColumns(
                {"day": F.to_date("recorded_at"), "bucket": bucket_of("location", buckets=buckets)}).persist()
            try:
                days |= set(store.write_partials(silver, batch_id))
            finally:
                silver.unpersist()
        if not days:
            return
        days_list = sorted(days)
        wr = w_store.read_partials(spark, days_list)
        ar = a_store.read_partials(spark, days_list)
        if wr is None:
            return
        if ar is None:
            ar = spark.createDataFrame([], _silver(spark.createDataFrame([], a_schema), run_id, run_time,
                                                   "air_pollution").schema)
        wr.createOrReplaceTempView("weather_rich")
        ar.createOrReplaceTempView("air_pollution_parsed")
        with strict_sql(spark):
            merged = spark.sql(_report_model().sql)
        report.replace_days(merged.withColumns(
            {"day": F.col("recorded_day"), "bucket": bucket_of("location", buckets=buckets)}))

    return _start(w.unionByName(a), "daily_report", checkpoint, trigger, fn=run)


def read_daily_report(spark: SparkSession, root: str) -> DataFrame:
    return DayPartitionedStore(root).read_table(spark).drop("day", "bucket")


# --- API responses -> raw records ---------------------------------------------------------

def start_api_ingest(pages: DataFrame, places: DataFrame, root: str, checkpoint: str, source: str = "SkyData",
                     run_start: datetime | None = None, trigger: dict | None = None,
                     buckets: int = DEFAULT_BUCKETS) -> StreamingQuery:
    """Ingest recorded responses as they arrive; a later response for a record replaces it."""
    store = DayPartitionedStore(root)
    run_start = run_start or datetime.now(timezone.utc).replace(tzinfo=None)
    slugs = ingest.geocoded_places(places).groupBy("lat", "lon").agg(F.min("location").alias("location"))

    def partial(batch: DataFrame) -> DataFrame:
        return ingest.pick_latest(ingest.record_versions(batch)).withColumns(
            {"day": utc_day("dt"), "bucket": bucket_of("lat", "lon", buckets=buckets)})

    def merge(rows: DataFrame) -> DataFrame:
        best = ingest.pick_latest(rows)
        ingestion_id = f"{source}-{run_start.isoformat()}"
        return best.join(slugs, ["lat", "lon"], "left").select(
            "endpoint", "lat", "lon", "location", "dt", utc_day("dt").alias("day"),
            bucket_of("lat", "lon", buckets=buckets).alias("bucket"),
            F.col("b.request_id").alias("request_id"),
            F.coalesce(F.col("b.n_fields"), F.lit(0)).cast("int").alias("n_fields"),
            F.lit(source).alias("source"), F.lit(ingestion_id).alias("ingestion_id"),
            F.lit(run_start).cast("timestamp_ntz").alias("ingested_at"),
            F.col("b.record").alias("record"),
        )

    return _start(pages, "api_ingest", checkpoint, trigger, fn=merge_batch(store, partial, merge))


API_RECORD_COLUMNS = ("endpoint", "lat", "lon", "location", "dt", "day", "request_id", "n_fields", "source",
                      "ingestion_id", "ingested_at", "record")


def read_api_records(spark: SparkSession, root: str) -> DataFrame:
    """Current raw records; partition columns are put back in their place in the row."""
    return DayPartitionedStore(root).read_table(spark).select(*API_RECORD_COLUMNS)
