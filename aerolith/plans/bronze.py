"""Bronze staging: raw nested records to all-text flat tables with run stamps.

``weather`` records give the root table ``weather`` and the child table
``weather__weather`` (one row per condition element, linked by ``<path>-<dt>``);
``air_pollution`` records give ``air_pollution``. Columns are sorted by name, then the
two stamps follow. Columns the silver models need are padded with NULL when no
record carries them (a dry period has no ``rain``).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from aerolith.operators.normalize import flatten, stamp
from aerolith.plans.lake import Lake

WEATHER_EXPECTED = (
    "clouds__all", "dt", "ingested_at", "ingestion_id", "main__feels_like", "main__humidity", "main__pressure",
    "main__temp", "main__temp_max", "main__temp_min", "path", "rain__1h", "source", "wind__deg", "wind__gust",
    "wind__speed",
)
AIR_POLLUTION_EXPECTED = (
    "components__co", "components__nh3", "components__no", "components__no2", "components__o3", "components__pm10",
    "components__pm2_5", "components__so2", "dt", "ingested_at", "ingestion_id", "main__aqi", "path", "source",
)
CONDITIONS_TABLE = "weather__weather"
CONDITION_COLUMNS = ("description", "icon", "id", "main", "parent_id")


def run_time_text(run_time: datetime) -> str:
    """ISO text of the staging time, written identically on every row."""
    return run_time.isoformat()


def stage(raw: DataFrame, table: str, run_id: str, run_time: datetime, expected: tuple[str, ...] = (),
          key_columns: tuple[str, ...] = ("path", "dt")) -> dict[str, DataFrame]:
    """Flatten one raw dataset and stamp every resulting table."""
    tables = flatten(raw, table, key_columns=key_columns, expected=expected)
    return stamp(tables, run_id, run_time_text(run_time))


def stage_weather(raw_weather: DataFrame, run_id: str, run_time: datetime) -> dict[str, DataFrame]:
    tables = stage(raw_weather, "weather", run_id, run_time, WEATHER_EXPECTED)
    if CONDITIONS_TABLE not in tables:
        raise ValueError("raw weather records carry no 'weather' condition array")
    return tables


def stage_air_pollution(raw_air: DataFrame, run_id: str, run_time: datetime) -> dict[str, DataFrame]:
    return stage(raw_air, "air_pollution", run_id, run_time, AIR_POLLUTION_EXPECTED)


def stage_all(raw_weather: DataFrame, raw_air: DataFrame, run_id: str, run_time: datetime) -> dict[str, DataFrame]:
    """The three bronze tables of the weather pipeline (plus any extra arrays found)."""
    tables = stage_weather(raw_weather, run_id, run_time)
    tables.update(stage_air_pollution(raw_air, run_id, run_time))
    return tables


def stage_datasets(spark, raw_root: str, lake: Lake, datasets: dict[str, tuple[str, ...]], run_id: str,
                   run_time: datetime, key_columns: tuple[str, ...] = ("path", "dt")) -> dict[str, DataFrame]:
    """Stage every named raw JSON dataset under ``raw_root`` and overwrite all resulting tables.

    ``datasets`` maps a dataset folder name to the root columns it must always have. Each
    dataset is read once (all history), flattened into its root and child tables, stamped,
    and written to the bronze layer.
    """
    from aerolith.sources.raw import read_raw_json

    written: dict[str, DataFrame] = {}
    for name, expected in datasets.items():
        raw = read_raw_json(spark, f"{raw_root.rstrip('/')}/{name}")
        written.update(write_bronze(lake, stage(raw, name, run_id, run_time, expected, key_columns)))
    return written


def write_bronze(lake: Lake, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Overwrite every bronze table and return readers of the written files."""
    return {name: lake.write(df, "bronze", name) for name, df in tables.items()}
