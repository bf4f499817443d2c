"""Quality checks over raw history: repeats, coverage, gaps, lateness, runs, bad rows.

Inputs are raw record DataFrames (``weather_hourly``-shaped and ``air_hourly``-shaped).
Every check is a grouped aggregate or a per-place window with built-in expressions, so
Spark partially aggregates before each shuffle; groups are keyed by place *and* time, so
a place that reports far more often than the others does not concentrate in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F

from aerolith.functions import file_stem, hours_between, local_day, parse_ntz, utc_day
from aerolith.sources.raw import AIR_POLLUTION, WEATHER, history, with_place

IGNORED_FOR_VERSIONS = ("path", "ingestion_id", "ingested_at")


def _keyed(df: DataFrame, endpoint: str) -> DataFrame:
    return df.withColumn("endpoint", F.lit(endpoint)).withColumn("location", file_stem("path")).withColumn(
        "key_dt", F.col("dt").cast("bigint"))


def _repeated(df: DataFrame, endpoint: str) -> DataFrame:
    """Rows of one endpoint whose (place, second) occurs more than once, with a payload text.

    Repeated keys are found first with a plain count (partially aggregated, a few bytes per
    key); only those rows are then rendered to text and compared, so the expensive part
    touches the small repeated share of the data, not all of it.
    """
    keyed = _keyed(df, endpoint)
    keys = keyed.groupBy("location", "key_dt").count().where(F.col("count") > 1).drop("count")
    kept = [c for c in df.columns if c not in IGNORED_FOR_VERSIONS]
    return keyed.join(keys, ["location", "key_dt"], "left_semi").select(
        "endpoint", "location", F.col("key_dt").alias("dt"), "ingestion_id",
        F.to_json(F.struct(*[F.col(f"`{c}`") for c in kept])).alias("payload"),
    )


def duplicate_readings(weather: DataFrame, air: DataFrame) -> DataFrame:
    """Keys (endpoint, place, second) recorded more than once, with copies, versions and runs."""
    rows = _repeated(weather, WEATHER).unionByName(_repeated(air, AIR_POLLUTION))
    return rows.groupBy("endpoint", "location", "dt").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("payload").alias("versions"),
        F.count_distinct("ingestion_id").alias("runs"),
    )


def reading_versions(weather: DataFrame) -> DataFrame:
    """Every raw copy of a reading: its (place, second), and ``v``, whose order says which copy is current."""
    return weather.select(
        file_stem("path").alias("location"),
        F.col("dt").cast("bigint").alias("dt"),
        F.struct(
            parse_ntz("ingested_at").alias("ingested_at"),
            F.col("ingestion_id"),
            F.col("main.temp").alias("temp"),
            F.col("rain.`1h`").alias("rain"),
        ).alias("v"),
    )


def dedup_latest(weather: DataFrame) -> DataFrame:
    """One current reading per (place, second): greatest ingestion time, then run id, wins.

    ``max`` over a struct compares its fields in order and has a partial (map-side) form,
    so even a key repeated many times is reduced before the shuffle.
    """
    return merge_latest(reading_versions(weather).withColumn("copies", F.lit(1).cast("bigint")))


def latest_copies(raw: DataFrame) -> DataFrame:
    """Raw rows reduced to the latest copy of each (place, second), all columns kept.

    The copy with the greatest ingestion time, then run id, wins; remaining exact ties
    are broken by the row's other values, so the result is deterministic. ``max`` over
    a struct aggregates map-side, so heavily repeated keys shrink before the shuffle.
    """
    others = [c for c in raw.columns if c not in ("ingested_at", "ingestion_id")]
    ranked = F.struct(
        parse_ntz("ingested_at").alias("__t"), F.col("ingestion_id"), F.col("ingested_at"),
        *[F.col(f"`{c}`") for c in others],
    )
    best = raw.groupBy(file_stem("path").alias("__place"), F.col("dt").alias("__dt")).agg(F.max(ranked).alias("b"))
    return best.select(*[F.col(f"b.`{c}`").alias(c) for c in raw.columns])


def merge_latest(partials: DataFrame) -> DataFrame:
    """Combine (location, dt, v, copies) rows into the current reading per key."""
    return (
        partials.groupBy("location", "dt")
        .agg(F.max("v").alias("v"), F.sum("copies").alias("copies"))
        .select("location", "dt", "v.ingestion_id", "v.ingested_at", "v.temp", "v.rain", "copies")
    )


def _per_run(weather: DataFrame) -> DataFrame:
    """Per (place, second): the winning version ``v``, and how many copies each ingestion run has, as a map."""
    by_run = reading_versions(weather).groupBy("location", "dt", F.coalesce("v.ingestion_id", F.lit("")).alias("run")).agg(
        F.max("v").alias("v"), F.count(F.lit(1)).alias("n"))
    runs = F.map_from_entries(F.array_sort(F.collect_list(F.struct("run", "n"))))
    return by_run.groupBy("location", "dt").agg(F.max("v").alias("v"), runs.alias("runs"))


def upsert_current_readings(spark, weather: DataFrame, root: str, buckets: int = 1) -> DataFrame:
    """Upsert the current reading of every (place, second) in ``weather`` into a stored table.

    A stored version gives way only to one that wins against it, so an older run that arrives late changes
    nothing but ``copies``. Copies are kept per ingestion run: a run given again replaces its own count, and
    the same input twice leaves the table unchanged. The table is partitioned by UTC day and place bucket
    (more ``buckets`` suit days of many gigabytes); only the slices present in the input are rewritten. They are
    checkpointed first, so no job reads the files it replaces.
    """
    from aerolith.plans.lake import list_entries
    from aerolith.streaming.store import DayPartitionedStore, bucket_of

    store = DayPartitionedStore(root)
    merged = _per_run(weather).withColumns({"day": utc_day("dt"), "bucket": bucket_of("location", buckets=buckets)})
    if list_entries(spark, store.table):
        merged = merged.checkpoint(eager=True)
        slices = merged.select("day", "bucket").distinct()
        stored = store.read_table(spark).join(slices, ["day", "bucket"], "left_semi")
        old = stored.select("location", "dt", "day", "bucket", F.col("v").alias("old_v"), F.col("runs").alias("old_runs"))
        kept = F.map_filter("old_runs", lambda run, _: ~F.coalesce(F.map_contains_key("runs", run), F.lit(False)))
        merged = merged.join(old, ["location", "dt", "day", "bucket"], "full").select(
            "location", "dt", F.greatest("v", "old_v").alias("v"),
            F.when(F.col("runs").isNull(), F.col("old_runs")).when(F.col("old_runs").isNull(), F.col("runs"))
            .otherwise(F.map_concat(kept, "runs")).alias("runs"), "day", "bucket")
    store.replace_days(merged.checkpoint(eager=True))
    copies = F.aggregate(F.map_values("runs"), F.lit(0).cast("bigint"), lambda total, n: total + n)
    return store.read_table(spark).select("location", "dt", "v.ingestion_id", "v.ingested_at", "v.temp", "v.rain",
                                          copies.alias("copies"))


def hourly_completeness(weather: DataFrame, air: DataFrame) -> DataFrame:
    """Per endpoint, place and UTC day: hours with a reading, hours missing, readings.

    Counted in two aggregates (per hour, then per day) instead of a distinct count, so
    the sub-hourly place is reduced to at most 24 rows per day before the second shuffle.
    """
    h = history(weather, air).select(
        "endpoint", "location", utc_day("dt").alias("day"), F.floor(F.col("dt") / 3600).alias("hour")
    )
    per_hour = h.groupBy("endpoint", "location", "day", "hour").agg(F.count(F.lit(1)).alias("n"))
    return per_hour.groupBy("endpoint", "location", "day").agg(
        F.count(F.lit(1)).cast("int").alias("hours_present"),
        (F.lit(24) - F.count(F.lit(1))).cast("int").alias("missing_hours"),
        F.sum("n").alias("readings"),
    )


def missing_place_days(weather: DataFrame, air: DataFrame) -> DataFrame:
    """Calendar days with no reading strictly between a place's first and last day."""
    days = history(weather, air).select("endpoint", "location", utc_day("dt").alias("day")).distinct()
    w = Window.partitionBy("endpoint", "location").orderBy("day")
    gaps = days.withColumn("next_day", F.lead("day").over(w)).where(F.datediff("next_day", "day") > 1)
    return gaps.select(
        "endpoint",
        "location",
        F.explode(F.sequence(F.date_add("day", 1), F.date_sub("next_day", 1))).alias("day"),
    )


def late_arrivals(weather: DataFrame, air: DataFrame, threshold_hours: float = 48.0) -> DataFrame:
    """Per endpoint, place and UTC day: records, late records and the largest lag in hours."""
    h = history(weather, air)
    lag = hours_between(parse_ntz("ingested_at"), "dt")
    return (
        h.select("endpoint", "location", utc_day("dt").alias("day"), lag.alias("lag"))
        .groupBy("endpoint", "location", "day")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_if(F.col("lag") > F.lit(float(threshold_hours))).alias("late"),
            F.max("lag").alias("max_lag_hours"),
        )
    )


def ingestion_runs(weather: DataFrame, air: DataFrame) -> DataFrame:
    """Per endpoint and run: rows, files, places, covered seconds and run start/end."""
    h = history(weather, air).withColumn("ingested_ts", parse_ntz("ingested_at"))
    return h.groupBy("endpoint", "ingestion_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("path").alias("files"),
        F.count_distinct("location").alias("places"),
        F.min("dt").alias("first_dt"),
        F.max("dt").alias("last_dt"),
        F.min("ingested_ts").alias("started_at"),
        F.max("ingested_ts").alias("finished_at"),
    )


def last_saved_date(weather: DataFrame | None, air: DataFrame | None) -> DataFrame:
    """High-water mark per endpoint and place: first and last day folder, and folder count."""
    h = history(weather, air)
    return h.groupBy("endpoint", "location").agg(
        F.min("folder_day").alias("first_day"),
        F.max("folder_day").alias("last_day"),
        F.count_distinct("folder_day").alias("files"),
    )


def bucket_by_day(weather: DataFrame, air: DataFrame, zone: str = "Europe/Madrid") -> DataFrame:
    """Per endpoint, place and local day of ``dt``: records, and those filed under another day."""
    h = history(weather, air).withColumn("day", local_day("dt", zone))
    return h.groupBy("endpoint", "location", "day").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(~F.col("folder_day").eqNullSafe(F.col("day"))).alias("misfiled"),
    )


def raw_after_refetch(weather: DataFrame, air: DataFrame) -> DataFrame:
    """Per endpoint, place and day folder: the latest run, rows it keeps and rows it replaces.

    Rows are first counted per (place-day, run), which reduces even a very hot place-day
    to one row per run before the shuffle; the latest run (greatest ingestion time, then
    run id) and its row count then come from one more aggregate over those partials.
    """
    h = history(weather, air)
    key = ["endpoint", "location", "folder_day"]
    per_run = h.groupBy(*key, "ingestion_id").agg(
        F.count(F.lit(1)).alias("n"), F.max(parse_ntz("ingested_at")).alias("last_at")
    )
    return per_run.groupBy(*key).agg(
        F.max(F.struct("last_at", "ingestion_id", "n")).alias("latest"),
        F.sum("n").alias("total"),
    ).select(
        "endpoint", "location", F.col("folder_day").alias("day"),
        F.col("latest.ingestion_id").alias("latest_run"),
        F.col("latest.n").alias("kept"),
        (F.col("total") - F.col("latest.n")).alias("dropped"),
    )


def current_files(raw: DataFrame) -> DataFrame:
    """The rows of each place-day's latest run, with its ``location`` and ``day``."""
    placed = with_place(raw).withColumnRenamed("folder_day", "day")
    per_run = placed.groupBy("location", "day", "ingestion_id").agg(F.max(parse_ntz("ingested_at")).alias("last_at"))
    latest = per_run.groupBy("location", "day").agg(F.max(F.struct("last_at", "ingestion_id")).alias("latest"))
    return placed.join(latest.select("location", "day", "latest.ingestion_id"), ["location", "day", "ingestion_id"],
                       "left_semi")


def replace_place_days(rows: DataFrame, root: str) -> None:
    """Store rows in a few large files a day; :func:`stored_place_days` reads what then holds.

    A place-day given again replaces the stored one as a whole. Files that also hold other place-days stay byte for byte as they are:
    the new rows go beside them with a higher ``written``, and the replaced ones no longer count. A day of which every stored
    place is given again is overwritten.
    """
    from aerolith.plans.lake import list_entries

    spark, written = rows.sparkSession, 0
    if list_entries(spark, root):
        rows, stored = rows.checkpoint(), _latest_writes(spark.read.parquet(root)).checkpoint()
        written = stored.agg(F.max("written")).first()[0] + 1
        shared = stored.join(rows, ["day", "location"], "left_anti").select("day").distinct().checkpoint()
        _by_day(rows.join(F.broadcast(shared), "day", "left_semi"), written).mode("append").parquet(root)
        rows = rows.join(F.broadcast(shared), "day", "left_anti")
    _by_day(rows, written).mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(root)


def _by_day(rows: DataFrame, written: int) -> DataFrameWriter:
    return rows.withColumn("written", F.lit(written)).hint("rebalance", "day").write.partitionBy("day")


def _latest_writes(stored: DataFrame) -> DataFrame:
    return stored.groupBy("day", "location").agg(F.max("written").alias("written"))


def stored_place_days(spark: SparkSession, root: str) -> DataFrame:
    """The rows that :func:`replace_place_days` stored last for each place-day."""
    stored = spark.read.parquet(root)
    return stored.join(_latest_writes(stored), ["day", "location", "written"], "left_semi").drop("written")


def quarantine_rules() -> list[tuple[str, F.Column]]:
    """Rules in the order they are tested: (reason, condition under which a row fails)."""
    return [
        ("no_location", ~F.coalesce(F.col("path").endswith(".json"), F.lit(False))),
        ("no_dt", F.col("dt").isNull()),
        ("no_main", F.col("main").isNull() | F.col("main.temp").isNull()),
        ("bad_humidity", ~F.col("main.humidity").between(0, 100)),
        ("bad_clouds", ~F.col("clouds.all").between(0, 100)),
        ("bad_direction", ~F.col("wind.deg").between(0, 360)),
        ("negative_rain", F.col("rain.`1h`") < 0),
        ("temp_order", F.col("main.temp_min") > F.col("main.temp_max")),
    ]


def quarantine_reason(rules: list[tuple[str, F.Column]] | None = None) -> F.Column:
    """The first failing rule's name, NULL for a clean row (a NULL test never fails)."""
    expr = None
    for name, failing in reversed(rules if rules is not None else quarantine_rules()):
        cond = F.coalesce(failing, F.lit(False))
        expr = F.when(cond, F.lit(name)) if expr is None else F.when(cond, F.lit(name)).otherwise(expr)
    return expr


def classify_readings(weather: DataFrame) -> DataFrame:
    """Every raw weather row with its quarantine ``reason`` (NULL when clean)."""
    return weather.withColumn("reason", quarantine_reason())


def split_quarantine(weather: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows for staging, bad rows with their reason)."""
    classified = classify_readings(weather)
    clean = classified.where(F.col("reason").isNull()).drop("reason")
    bad = classified.where(F.col("reason").isNotNull())
    return clean, bad
