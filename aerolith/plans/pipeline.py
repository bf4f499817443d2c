"""The weather pipeline end to end: raw -> bronze -> silver -> gold -> ml.

``refresh_all_layers`` stages all raw history to the three bronze tables, then runs the
model chain over them, overwriting every table of every layer, and returns the ml table.
``preview`` computes and chains the same models without writing anything. Individual
tables can be built in memory with :func:`build_tables`, which is what the single-table
jobs use.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from aerolith.plans import bronze
from aerolith.plans.chain import Model, builtin_models, register, run_chain
from aerolith.plans.lake import Lake

SILVER = ("weather_parsed", "weather__weather_parsed", "air_pollution_parsed", "weather_rich")
READING_KEYS = dict(zip(SILVER, ("weather_id", "parent_id", "air_pollution_id", "weather_id")))


def models_up_to(last: str) -> list[Model]:
    models = builtin_models()
    names = [m.name for m in models]
    if last not in names:
        raise KeyError(f"unknown model {last!r}; models are {names}")
    return models[: names.index(last) + 1]


def build_tables(spark: SparkSession, raw_weather: DataFrame | None, raw_air: DataFrame | None,
                 run_id: str, run_time: datetime, last: str) -> dict[str, DataFrame]:
    """Bronze tables and models up to ``last``, computed lazily without writing anything.

    Only the bronze tables a model chain needs are staged: the weather models need
    weather, ``air_pollution_parsed`` needs air pollution.
    """
    models = models_up_to(last)
    tables: dict[str, DataFrame] = {}
    if raw_weather is not None:
        tables.update(bronze.stage_weather(raw_weather, run_id, run_time))
    if raw_air is not None:
        tables.update(bronze.stage_air_pollution(raw_air, run_id, run_time))
    register(tables)
    needed = [m for m in models if _inputs_present(m, tables)]
    tables.update(run_chain(spark, needed, lake=None))
    return tables


def _inputs_present(model: Model, tables: dict[str, DataFrame]) -> bool:
    if model.name == "air_pollution_parsed":
        return "air_pollution" in tables
    if model.name in ("weather_parsed", "weather__weather_parsed", "weather_rich"):
        return "weather" in tables
    return "weather" in tables and "air_pollution" in tables


def refresh_all_layers(spark: SparkSession, raw_weather: DataFrame, raw_air: DataFrame, lake: Lake,
                       run_id: str, run_time: datetime, extra_models: list[Model] | None = None,
                       quarantine: bool = False) -> DataFrame:
    """Rebuild bronze, silver, gold and ml from all raw history; returns the ml table as stored.

    With ``quarantine``, raw weather rows breaking basic physical or key rules are written
    to ``bronze/weather_quarantine`` with their reason, and only clean rows are staged.
    """
    if quarantine:
        from aerolith.operators.quality import split_quarantine

        raw_weather, bad = split_quarantine(raw_weather)
        lake.write(bad, "bronze", "weather_quarantine")
    staged = bronze.stage_all(raw_weather, raw_air, run_id, run_time)
    register(bronze.write_bronze(lake, staged))
    results = run_chain(spark, builtin_models() + list(extra_models or []), lake)
    return results["rain_prediction"]


def preview(spark: SparkSession, raw_weather: DataFrame, raw_air: DataFrame, run_id: str,
            run_time: datetime) -> DataFrame:
    """Dry run: every model is computed and chained, nothing is written; returns the ml table."""
    return build_tables(spark, raw_weather, raw_air, run_id, run_time, "rain_prediction")["rain_prediction"]


def ingest_and_refresh(spark: SparkSession, pages: DataFrame, places: DataFrame, lake: Lake, run_id: str,
                       run_time: datetime, source: str = "SkyData") -> DataFrame:
    """End to end: API responses -> raw files -> bronze -> silver -> gold -> ml, one run id.

    Records are written to ``<lake>/raw`` (replacing only the place-days they cover), and
    the layers are then rebuilt from all raw history found there.
    """
    from aerolith.operators import ingest
    from aerolith.sources.raw import read_raw_partitioned

    raw_root = f"{lake.root}/raw"
    records = ingest.raw_records(pages, places, source=source, ingestion_id=run_id, run_start=run_time)
    ingest.write_raw(records.where("location IS NOT NULL"), raw_root)
    weather = read_raw_partitioned(spark, raw_root, "weather")
    air = read_raw_partitioned(spark, raw_root, "air_pollution")
    return refresh_all_layers(spark, weather, air, lake, run_id, run_time)
