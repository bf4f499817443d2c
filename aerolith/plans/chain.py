"""SQL model chain: run SQL files in order, each as a table named after its file stem.

A model is a Spark SQL statement (CTEs allowed) over tables registered as temporary
views. After a model runs, its result is registered under the model's name so later
models can read it:

- with a :class:`~aerolith.plans.lake.Lake`, the result is written to its layer and the
  view reads the written files (each model is computed once, later models start from
  storage, and lineage stays short);
- without one (a dry run), the view is the unwritten DataFrame and nothing is stored.

Models run in the order given (:mod:`aerolith.plans.graph` finds the order itself); the first failing model
stops the run and its error propagates, naming the model.
"""

from __future__ import annotations

from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from aerolith.plans.lake import Lake
from aerolith.session import strict_sql

MODELS_DIR = Path(__file__).parent / "models"


@dataclass(frozen=True)
class Model:
    """One SQL model: the table it defines, its statement and the layer it is stored in."""

    name: str
    sql: str
    layer: str

    @classmethod
    def from_file(cls, path: str | Path, layer: str) -> Model:
        path = Path(path)
        return cls(path.stem, path.read_text(encoding="utf-8"), layer)


class ModelFailed(RuntimeError):
    def __init__(self, model: str, cause: Exception):
        super().__init__(f"model {model!r} failed: {cause}")
        self.model = model
        self.cause = cause


def builtin_models() -> list[Model]:
    """The weather pipeline: four silver models, the gold report, the ml training table."""
    order = [
        ("silver", "weather_parsed"),
        ("silver", "weather__weather_parsed"),
        ("silver", "air_pollution_parsed"),
        ("silver", "weather_rich"),
        ("gold", "daily_general_report"),
        ("ml", "rain_prediction"),
    ]
    return [Model.from_file(MODELS_DIR / layer / f"{name}.sql", layer) for layer, name in order]


def example_model(name: str, layer: str = "gold") -> Model:
    """A shipped example of a user model (``recording_count``, ``location_recordings``)."""
    return Model.from_file(MODELS_DIR / "examples" / f"{name}.sql", layer)


def register(tables: dict[str, DataFrame]) -> None:
    """Expose DataFrames to SQL models under their names."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def run_model(spark: SparkSession, model: Model, lake: Lake | None) -> DataFrame:
    """Run one model, store it (unless dry) and register it for later models."""
    try:
        with strict_sql(spark):
            result = spark.sql(model.sql)
        if lake is not None:
            result = lake.write(result, model.layer, model.name)
    except Exception as exc:  # report which model stopped the run
        raise ModelFailed(model.name, exc) from exc
    result.createOrReplaceTempView(model.name)
    return result


def run_chain(spark: SparkSession, models: list[Model], lake: Lake | None) -> dict[str, DataFrame]:
    """Run models in order; returns every model's DataFrame by name."""
    results: dict[str, DataFrame] = {}
    for model in models:
        results[model.name] = run_model(spark, model, lake)
    return results
