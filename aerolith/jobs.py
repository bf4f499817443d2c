"""Runnable jobs: each takes a SparkSession and the folder holding the input tables.

The folder holds one Parquet table per name: ``weather_hourly`` and ``air_hourly`` (raw
history records with their file ``path``), ``api_pages`` (recorded history-API
responses), ``place_list`` and ``geo_hits`` (places and geocoder answers) and
``cost_export`` (the cloud cost export). Every job returns a DataFrame; jobs whose point
is to store tables also write them under ``lake_root`` (default: a new folder for each run
in the session's shared ``spark.checkpoint.dir``, else in its warehouse).
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolith.operators import catch_up, compaction, costs, ingest, json_tables, quality, series, sketches
from aerolith.plans import changes, graph, pipeline, reports
from aerolith.plans.bronze import stage_all, stage_weather, write_bronze
from aerolith.plans.chain import builtin_models, example_model, run_model
from aerolith.plans.lake import BucketedLake, Lake, buckets_for
from aerolith.session import shared_dir, unique_path
from aerolith.sources import api, places
from aerolith.sources.raw import read_raw_partitioned
from aerolith.sources.recorded import recorded_answers

DEFAULT_RUN_ID = "manual-run"
DEFAULT_RUN_TIME = datetime(2026, 1, 1, 6, 0, 0)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer splits than the cluster has cores.

    A small input stored as a single row group is read by one task, which then does all
    per-row work (JSON parsing, flattening) alone. Large inputs already yield many
    splits, so they are returned unchanged and no shuffle is added.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)


def default_lake(spark: SparkSession, lake_root: str | None) -> Lake:
    if lake_root is None:
        lake_root = unique_path(shared_dir(spark) or spark.conf.get("spark.sql.warehouse.dir"), "lake")
    return Lake(spark, lake_root)


def _stored(spark, folder, layer: str, name: str, run_id, run_time, lake_root: str | None, weather=True, air=True) -> DataFrame:
    """Build one table of the pipeline and store it in its layer; returns the stored table."""
    last = {"weather": "weather_parsed", "weather__weather": "weather_parsed", "air_pollution": "air_pollution_parsed"}
    df = _models(spark, folder, last.get(name, name), run_id, run_time, weather, air)[name]
    return default_lake(spark, lake_root).write(df, layer, name)


def _models(spark, folder, last, run_id, run_time, weather=True, air=True) -> dict[str, DataFrame]:
    return pipeline.build_tables(
        spark,
        table(spark, folder, "weather_hourly") if weather else None,
        table(spark, folder, "air_hourly") if air else None,
        run_id,
        run_time,
        last,
    )


# --- bronze -------------------------------------------------------------------------------

def stage_bronze_weather(spark, folder, run_id=DEFAULT_RUN_ID, run_time=DEFAULT_RUN_TIME,
                         lake_root: str | None = None) -> DataFrame:
    """Bronze ``weather``: one text column per leaf of every raw weather record, with run stamps."""
    return _stored(spark, folder, "bronze", "weather", run_id, run_time, lake_root, air=False)


def stage_bronze_conditions(spark, folder, run_id=DEFAULT_RUN_ID, run_time=DEFAULT_RUN_TIME,
                            lake_root: str | None = None) -> DataFrame:
    """Bronze ``weather__weather``: one text row per condition element, linked by ``<path>-<dt>``."""
    return _stored(spark, folder, "bronze", "weather__weather", run_id, run_time, lake_root, air=False)


def stage_bronze_air_pollution(spark, folder, run_id=DEFAULT_RUN_ID, run_time=DEFAULT_RUN_TIME,
                               lake_root: str | None = None) -> DataFrame:
    """Bronze ``air_pollution``: one text column per leaf of every raw pollution record."""
    return _stored(spark, folder, "bronze", "air_pollution", run_id, run_time, lake_root, weather=False)


# --- silver, gold, ml ---------------------------------------------------------------------

def weather_parsed(spark, folder, run_id=DEFAULT_RUN_ID, run_time=DEFAULT_RUN_TIME,
                   lake_root: str | None = None) -> DataFrame:
    """Typed silver readings: Celsius temperatures, UTC reading time, place and reading key."""
    return _stored(spark, folder, "silver", "weather_parsed", run_id, run_time, lake_root, air=False)


def conditions_parsed(spark, folder, run_id=DEFAULT_RUN_ID, run_time=DEFAULT_RUN_TIME,
                      lake_root: str | None = None) -> DataFrame:
    """Typed silver condition rows keyed to their reading by ``<place>-<dt>``."""
    return _stored(spark, folder, "silver", "weather__weather_parsed", run_id, run_time, lake_root, air=False)


def air_pollution_parsed(spark, folder, run_id=DEFAULT_RUN_ID, run_time=DEFAULT_RUN_TIME,
                         lake_root: str | None = None) -> DataFrame:
    """Typed silver pollution readings with UTC time, place and key."""
    return _stored(spark, folder, "silver", "air_pollution_parsed", run_id, run_time, lake_root, weather=False)


def _conditions(spark, folder) -> DataFrame:
    return _models(spark, folder, "weather__weather_parsed", DEFAULT_RUN_ID, DEFAULT_RUN_TIME, air=False)[
        "weather__weather_parsed"]


def collapse_conditions(spark, folder) -> DataFrame:
    """Greatest condition name and, independently, description per reading key."""
    return reports.collapse_conditions(_conditions(spark, folder))


def condition_conflicts(spark, folder) -> DataFrame:
    """Reading keys whose collapsed name and description never occur in one condition row."""
    return reports.condition_conflicts(_conditions(spark, folder))


def weather_rich(spark, folder, run_id=DEFAULT_RUN_ID, run_time=DEFAULT_RUN_TIME,
                 lake_root: str | None = None) -> DataFrame:
    """Silver readings with their collapsed condition name and description."""
    return _stored(spark, folder, "silver", "weather_rich", run_id, run_time, lake_root, air=False)


def weather_with_pollution(spark, folder) -> DataFrame:
    """Readings paired with the pollution records of the same place and second."""
    t = _models(spark, folder, "weather_rich", DEFAULT_RUN_ID, DEFAULT_RUN_TIME)
    return reports.weather_with_pollution(t["weather_rich"], t["air_pollution_parsed"])


def _report(spark, folder) -> DataFrame:
    return _models(spark, folder, "daily_general_report", DEFAULT_RUN_ID, DEFAULT_RUN_TIME)["daily_general_report"]


def daily_general_report(spark, folder, run_id=DEFAULT_RUN_ID, run_time=DEFAULT_RUN_TIME,
                         lake_root: str | None = None) -> DataFrame:
    """Per place and UTC day: weather averages, extremes, rain totals, air quality."""
    return _stored(spark, folder, "gold", "daily_general_report", run_id, run_time, lake_root)


def daily_report_current(spark, folder, run_id=DEFAULT_RUN_ID, run_time=DEFAULT_RUN_TIME) -> DataFrame:
    """The daily report over the current version of each reading and pollution record.

    Re-ingested and repeated copies of a (place, second) are reduced to the latest one
    before staging, so every reading and pollution record counts once.
    """
    weather = quality.latest_copies(table(spark, folder, "weather_hourly"))
    air = quality.latest_copies(table(spark, folder, "air_hourly"))
    return pipeline.build_tables(spark, weather, air, run_id, run_time, "daily_general_report")[
        "daily_general_report"]


def next_day_rain(spark, folder) -> DataFrame:
    """Each place-day beside the rain of the place's next reported day and the gap to it."""
    return reports.next_day_rain(_report(spark, folder))


def rain_prediction(spark, folder, run_id=DEFAULT_RUN_ID, run_time=DEFAULT_RUN_TIME,
                    lake_root: str | None = None) -> DataFrame:
    """Training table: daily weather labelled with the next reported day's rain class."""
    return _stored(spark, folder, "ml", "rain_prediction", run_id, run_time, lake_root)


def rain_label_balance(spark, folder) -> DataFrame:
    """Rows per rain label, with last rows and rows followed by a calendar gap."""
    t = _models(spark, folder, "rain_prediction", DEFAULT_RUN_ID, DEFAULT_RUN_TIME)
    return reports.rain_label_balance(t["rain_prediction"], reports.next_day_rain(t["daily_general_report"]))


def pollution_without_weather(spark, folder) -> DataFrame:
    """Pollution records the report drops because no reading shares their key."""
    t = _models(spark, folder, "air_pollution_parsed", DEFAULT_RUN_ID, DEFAULT_RUN_TIME)
    return reports.pollution_without_weather(t["weather_parsed"], t["air_pollution_parsed"])


# --- model chain --------------------------------------------------------------------------

def refresh_all_layers(spark, folder, run_id=DEFAULT_RUN_ID, run_time=DEFAULT_RUN_TIME,
                       lake_root: str | None = None) -> DataFrame:
    """Rebuild and store bronze, silver, gold and ml under ``lake_root``; returns the ml table."""
    lake = default_lake(spark, lake_root)
    return pipeline.refresh_all_layers(
        spark, table(spark, folder, "weather_hourly"), table(spark, folder, "air_hourly"), lake, run_id, run_time
    )


def refresh_bucketed_layers(spark, folder, run_id=DEFAULT_RUN_ID, run_time=DEFAULT_RUN_TIME, buckets: int | None = None,
                            lake_root: str | None = None) -> DataFrame:
    """The same rebuild with silver tables in buckets of the reading key, which later joins use; returns the daily report.

    A bucket is one task's share of a join, so by default their number grows with the history.
    """
    weather, air = _raw(spark, folder)
    buckets = buckets or buckets_for(max(weather.count(), air.count()))
    lake = BucketedLake(spark, default_lake(spark, lake_root).root, pipeline.READING_KEYS, buckets)
    pipeline.refresh_all_layers(spark, weather, air, lake, run_id, run_time)
    return lake.read("gold", "daily_general_report")


def model_preview(spark, folder, run_id=DEFAULT_RUN_ID, run_time=DEFAULT_RUN_TIME) -> DataFrame:
    """The same model chain as a dry run: nothing is written; returns the ml table."""
    return pipeline.preview(
        spark, table(spark, folder, "weather_hourly"), table(spark, folder, "air_hourly"), run_id, run_time
    )


def _user_model(spark, folder, name, lake_root, run_id, run_time) -> DataFrame:
    """Silver models in memory, then one example user model written to the lake's gold layer."""
    _models(spark, folder, "weather_rich", run_id, run_time, air=False)
    return run_model(spark, example_model(name), default_lake(spark, lake_root))


def recording_count(spark, folder, lake_root: str | None = None, run_id=DEFAULT_RUN_ID,
                    run_time=DEFAULT_RUN_TIME) -> DataFrame:
    """Example user model over the enriched readings, stored under its file name."""
    return _user_model(spark, folder, "recording_count", lake_root, run_id, run_time)


def run_sql_model(spark, folder, lake_root: str | None = None, run_id=DEFAULT_RUN_ID,
                  run_time=DEFAULT_RUN_TIME) -> DataFrame:
    """Example user SQL model (readings per place) run after the built-in ones and stored."""
    return _user_model(spark, folder, "location_recordings", lake_root, run_id, run_time)


def run_model_graph(spark, folder, changed: str = "weather__weather_parsed", lake_root: str | None = None, run_id=DEFAULT_RUN_ID,
                    run_time=DEFAULT_RUN_TIME) -> DataFrame:
    """Build every model's table, then see what an edit of the model ``changed`` makes run again."""
    lake = default_lake(spark, lake_root)
    tables = write_bronze(lake, stage_all(*_raw(spark, folder), run_id, run_time))
    models = [*builtin_models(), example_model("recording_count")]
    if changed not in {m.name for m in models}:
        raise KeyError(f"unknown model {changed!r}")
    graph.run_graph(spark, models, tables, lake, version=run_id)
    edited = [replace(m, sql=f"{m.sql}\n-- revised") if m.name == changed else m for m in models]
    return graph.run_graph(spark, edited, tables, lake, version=run_id)


# --- raw history quality ------------------------------------------------------------------

def _raw(spark, folder):
    return table(spark, folder, "weather_hourly"), table(spark, folder, "air_hourly")


def duplicate_readings(spark, folder) -> DataFrame:
    """Keys recorded more than once, with copies, distinct versions and runs."""
    return quality.duplicate_readings(*_raw(spark, folder))


def dedup_latest_readings(spark, folder, lake_root: str | None = None) -> DataFrame:
    """Current reading per place and second: the most recently ingested copy, upserted into a stored table."""
    root = f"{default_lake(spark, lake_root).root}/silver/current_readings"
    return quality.upsert_current_readings(spark, table(spark, folder, "weather_hourly"), root)


def hourly_completeness(spark, folder) -> DataFrame:
    """Hours with a reading per endpoint, place and UTC day."""
    return quality.hourly_completeness(*_raw(spark, folder))


def missing_place_days(spark, folder) -> DataFrame:
    """Days without readings between a place's first and last day."""
    return quality.missing_place_days(*_raw(spark, folder))


def late_arrivals(spark, folder, threshold_hours: float = 48.0) -> DataFrame:
    """How late readings arrive after their hour; rows above the threshold count as late."""
    return quality.late_arrivals(*_raw(spark, folder), threshold_hours=threshold_hours)


def ingestion_runs(spark, folder) -> DataFrame:
    """Per ingestion run: rows, files, places, covered seconds, start and end."""
    return quality.ingestion_runs(*_raw(spark, folder))


def last_saved_date(spark, folder) -> DataFrame:
    """First and last saved day folder per endpoint and place."""
    return quality.last_saved_date(*_raw(spark, folder))


def bucket_by_day(spark, folder, zone: str = "Europe/Madrid") -> DataFrame:
    """Records per local day of ``dt`` in ``zone``, and those filed under another folder day."""
    return quality.bucket_by_day(*_raw(spark, folder), zone=zone)


def raw_after_refetch(spark, folder, lake_root: str | None = None) -> DataFrame:
    """Per place-day folder: the latest run, rows it keeps and rows it replaces.

    Stores the rows that are kept, replacing only the place-days present in the given tables. Read them with
    :func:`aerolith.operators.quality.stored_place_days`.
    """
    lake, (weather, air) = default_lake(spark, lake_root), _raw(spark, folder)
    quality.replace_place_days(quality.current_files(weather), lake.path("raw", "weather"))
    quality.replace_place_days(quality.current_files(air), lake.path("raw", "air_pollution"))
    return quality.raw_after_refetch(weather, air)


def compact_raw_history(spark, folder, lake_root: str | None = None) -> DataFrame:
    """Rewrite the raw history into few large files; returns what these hold per endpoint and day."""
    lake, (weather, air) = default_lake(spark, lake_root), _raw(spark, folder)
    return compaction.contents({"weather": compaction.compact(weather, lake, "weather_compact"),
                                "air_pollution": compaction.compact(air, lake, "air_pollution_compact")})


def quarantine_bad_readings(spark, folder, run_id=DEFAULT_RUN_ID, run_time=DEFAULT_RUN_TIME,
                            lake_root: str | None = None) -> DataFrame:
    """Every raw weather row with the first quality rule it breaks (NULL when clean).

    Stores the bad rows with their reason, and stages the clean ones only.
    """
    lake, raw = default_lake(spark, lake_root), table(spark, folder, "weather_hourly")
    clean, bad = quality.split_quarantine(raw)
    lake.write(bad, "bronze", "weather_quarantine")
    write_bronze(lake, stage_weather(clean, run_id, run_time))
    return quality.classify_readings(raw).select("path", "dt", "reason")


def hourly_place_series(spark, folder, max_gap: timedelta = timedelta(hours=6)) -> DataFrame:
    """Regular hourly temperature, pressure and fine particles per place, gaps up to ``max_gap`` bridged."""
    return series.hourly_series(*_raw(spark, folder), max_gap=max_gap)


def report_history(spark, folder) -> DataFrame:
    """Every state the daily report has had, with the dates between which it held."""
    return series.report_history(*_raw(spark, folder))


def approx_distinct_places_per_day(spark, folder) -> DataFrame:
    """Approximate distinct places per endpoint and UTC day (HLL sketches)."""
    return sketches.distinct_places_per_day(*_raw(spark, folder))


def approx_pollutant_quantiles(spark, folder) -> DataFrame:
    """Approximate p50/p90/p99 of fine particles and nitrogen dioxide per place."""
    return sketches.pollutant_quantiles(table(spark, folder, "air_hourly"))


# --- places and ingestion -----------------------------------------------------------------

def _places(spark, folder) -> DataFrame:
    return places.read_place_list(spark, f"{folder.rstrip('/')}/place_list.parquet")


def _geocoded(spark, folder) -> DataFrame:
    return places.geocode(_places(spark, folder), table(spark, folder, "geo_hits"))


def geocode_places(spark, folder, lake_root: str | None = None) -> DataFrame:
    """The place list with entries lacking coordinates completed from the first geocoder hit.

    If there are any such entries, the new list is stored in the lake; the given one stays as it is.
    """
    return places.complete_place_list(spark, f"{folder.rstrip('/')}/place_list.parquet", table(spark, folder, "geo_hits"),
                                      target=default_lake(spark, lake_root).path("raw", "place_list"))


def place_slug_collisions(spark, folder) -> DataFrame:
    """Slugs shared by several distinct place names."""
    return places.slug_collisions(_geocoded(spark, folder))


def request_plan(spark, folder, start_date: date = date(2025, 12, 1), end_date: date = date(2025, 12, 7),
                 endpoints=None) -> DataFrame:
    """One request per place already carrying a name and coordinates, endpoint and day of the window."""
    return ingest.request_plan(_places(spark, folder), start_date, end_date, endpoints)


def refresh_changed_days(spark, folder, since: datetime = datetime(2025, 12, 15), run_id=DEFAULT_RUN_ID, run_time=DEFAULT_RUN_TIME,
                         lake_root: str | None = None) -> DataFrame:
    """Add the rows ingested from ``since`` on to all layers and return the report of the place-days they touch.

    Without ``lake_root``, the layers of the rows before ``since`` are built first, in a new lake.
    """
    weather, air = _raw(spark, folder)
    lake = changes.DailyLake(spark, default_lake(spark, lake_root).root)
    if not lake.exists("ml", "rain_prediction"):
        before = F.col("ingested_at").cast("timestamp_ntz") < F.lit(since).cast("timestamp_ntz")
        pipeline.refresh_all_layers(spark, weather.where(before), air.where(before), lake, f"before-{run_id}", run_time)
    return changes.refresh_changed_days(weather, air, lake, since, run_id, run_time)


def resume_ingestion(spark, folder, as_of: date = date(2026, 1, 10), start: date | None = None) -> DataFrame:
    """Window still to fetch per endpoint and place, from saved history up to ``as_of`` - 1."""
    weather, air = _raw(spark, folder)
    return ingest.resume_windows(weather, air, _places(spark, folder), as_of, start)


def _recorded(spark, folder, max_attempts: int):
    return lambda windows: recorded_answers(windows, table(spark, folder, "replay_pages"), max_attempts)


def resume_history_fetch(spark, folder, as_of: date = date(2026, 1, 8), zone: str = "Europe/Madrid", max_attempts: int = 7,
                         run_start: datetime = DEFAULT_RUN_TIME, lake_root: str | None = None) -> DataFrame:
    """Fetch and save what each place lacks up to the day before ``as_of``, from recorded answers of the API."""
    return catch_up.continue_history(*_raw(spark, folder), _geocoded(spark, folder), _recorded(spark, folder, max_attempts),
                                     default_lake(spark, lake_root), as_of, run_start, zone)


def nightly_run(spark, folder, as_of: date = date(2026, 1, 8), zone: str = "Europe/Madrid", max_attempts: int = 7,
                run_start: datetime = DEFAULT_RUN_TIME, lake_root: str | None = None) -> DataFrame:
    """Complete the place list, fetch and save what is new, and rebuild all layers; returns the daily report."""
    lake, (weather, air) = default_lake(spark, lake_root), _raw(spark, folder)
    geocode_places(spark, folder, lake.root)
    resume_history_fetch(spark, folder, as_of, zone, max_attempts, run_start, lake.root)
    root = f"{lake.root}/raw/history"
    # two tables are made from the weather: its many small files are opened once for both
    weather = weather.unionByName(read_raw_partitioned(spark, root, "weather", weather.schema).checkpoint())
    air = air.unionByName(read_raw_partitioned(spark, root, "air_pollution", air.schema))
    pipeline.refresh_all_layers(spark, weather, air, lake, f"nightly-{as_of}", run_start)
    return lake.read("gold", "daily_general_report")


def backfill_missing_days(spark, folder, zone: str = "Europe/Madrid", max_attempts: int = 7,
                          run_start: datetime = DEFAULT_RUN_TIME, lake_root: str | None = None) -> DataFrame:
    """Fetch and save the days missing within each place's history; one row per such day with what was recovered."""
    return catch_up.backfill(*_raw(spark, folder), _geocoded(spark, folder), _recorded(spark, folder, max_attempts),
                             default_lake(spark, lake_root), run_start, zone)


def ingest_api_history(spark, folder, source: str = "SkyData", run_start: datetime = DEFAULT_RUN_TIME,
                       destinations: list[str] | None = None) -> DataFrame:
    """Latest copy of every record the API returned, with place, day and audit stamps.

    Stores them in each of ``destinations`` (default: the raw history of a new lake).
    """
    recs = ingest.raw_records(_pages(spark, folder), _geocoded(spark, folder),
                              source=source, run_start=run_start).checkpoint()    # bodies are parsed once
    ingest.write_raw(recs, destinations or [f"{default_lake(spark, None).root}/raw/history"])
    return recs.drop("record")


# --- recorded API responses ---------------------------------------------------------------

def _pages(spark, folder) -> DataFrame:
    # parsing response bodies is the heavy per-row work, so make sure it runs on every core
    return spread(table(spark, folder, "api_pages"))


def source_weather(spark, folder) -> DataFrame:
    """Typed weather records of usable recorded responses."""
    return api.typed_weather(_pages(spark, folder))


def source_air_pollution(spark, folder) -> DataFrame:
    """Typed pollution records of usable recorded responses."""
    return api.typed_air_pollution(_pages(spark, folder))


def strict_cast_check(spark, folder) -> DataFrame:
    """Numeric fields of recorded records whose JSON value is not a (whole) number."""
    return api.strict_cast_failures(_pages(spark, folder))


def failed_api_requests(spark, folder) -> DataFrame:
    """Unusable responses, why, and whether a later identical request succeeded."""
    return api.failed_requests(_pages(spark, folder))


def page_coverage(spark, folder) -> DataFrame:
    """Per request chain: hours asked for, hours delivered, pages and requests."""
    return ingest.page_coverage(_pages(spark, folder))


def api_records_outside_window(spark, folder) -> DataFrame:
    """Recorded records whose time lies outside their request's window."""
    return ingest.records_outside_window(_pages(spark, folder))


def discover_schema(spark, folder) -> DataFrame:
    """Every table and column flattening the recorded records would produce, with fill counts."""
    return json_tables.discovered_columns(_pages(spark, folder))


def api_child_rows(spark, folder) -> DataFrame:
    """One row per element of every array in recorded records, linked to its parent."""
    return json_tables.child_rows(_pages(spark, folder))


def flatten_api_records(spark, folder) -> DataFrame:
    """All-text root table of both endpoints, a column per leaf."""
    return json_tables.root_table(_pages(spark, folder))


# --- tables of a layer --------------------------------------------------------------------

INPUT_TABLES = ("place_list", "geo_hits", "weather_hourly", "air_hourly", "api_pages", "cost_export")


def import_tables(spark, folder, names: list[str] | None = None, strict: bool = False) -> DataFrame:
    """Register every readable Parquet table of ``folder`` under its stem; report rows and columns."""
    from aerolith.plans.catalog import import_tables as run_import

    return run_import(spark, folder, names=names, strict=strict)


def import_input_tables(spark, folder, strict: bool = False) -> DataFrame:
    """:func:`import_tables` restricted to the pipeline's own input tables."""
    return import_tables(spark, folder, names=list(INPUT_TABLES), strict=strict)


# --- costs --------------------------------------------------------------------------------

def _costs(spark, folder) -> DataFrame:
    return table(spark, folder, "cost_export")


def cost_report(spark, folder, as_of: date = date(2026, 1, 1)) -> DataFrame:
    """Cost per period, day and category, with category position and period total."""
    return costs.report(_costs(spark, folder), as_of)


def cost_period_totals(spark, folder, as_of: date = date(2026, 1, 1)) -> DataFrame:
    """Total, development, development without Databricks, and running cost."""
    return costs.period_totals(_costs(spark, folder), as_of)


def cost_daily_by_category(spark, folder, lo: date | None = None, hi: date | None = None) -> DataFrame:
    """Cost per day and category within [lo, hi]."""
    return costs.daily_by_category(_costs(spark, folder), lo, hi)


def cost_category_order(spark, folder, order=costs.CATEGORY_ORDER) -> DataFrame:
    """Each category's total with its position in ``order``."""
    return costs.category_order(_costs(spark, folder), order)


def map_resource_category(spark, folder) -> DataFrame:
    """Each resource type with its category and row count; unmapped types fail."""
    return costs.resource_categories(_costs(spark, folder))



# --- models -------------------------------------------------------------------------------

def place_climate_clusters(spark, folder, k: int = 4) -> DataFrame:
    """Places grouped into ``k`` climate types (converged k-means) with distances."""
    from aerolith.operators import learning

    return learning.climate_clusters(_report(spark, folder), k=k)


def rain_class_model(spark, folder, cutoff: date = date(2025, 12, 1), model_root: str | None = None) -> DataFrame:
    """Train on days before ``cutoff``, store the model, and score the held-out days."""
    from aerolith.operators import learning

    lake = default_lake(spark, model_root)
    train, held = learning.split_rain_rows(rain_prediction(spark, folder, lake_root=lake.root), cutoff)
    model = learning.fit_rain_classifier(train)
    learning.save_rain_model(spark, model, f"{lake.root}/ml/rain_class_model", cutoff)
    return lake.write(learning.score_rain(model, held), "ml", "rain_class_scores")
