"""SQL models in any order: each runs after the tables it reads, and only if something behind it changed.

What a model reads is taken from Spark's own parse of its statement, so names defined inside it, comments and
text literals don't count. The lake remembers for every model what its table was built from. A later run
compares this with the models given then, and rewrites only the tables of changed models and of those behind them.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolith.plans.chain import Model, register, run_model
from aerolith.plans.lake import Lake

BUILT = ("state", "built_models")       # layer and table of what each stored table was built from


class MissingTable(LookupError):
    """A model reads a table that is neither given nor made by another model."""


class CircularModels(ValueError):
    """Some models read each other in a circle."""


@dataclass(frozen=True)
class Step:
    """A model with the tables it reads; ``number`` is 1 more than that of the last model it reads."""

    model: Model
    reads: tuple[str, ...]
    number: int


def _relations(plan) -> Iterator[str]:
    if plan.nodeName() == "UnresolvedRelation":
        yield plan.tableName()
    for inner in (plan.children(), plan.subqueries()):
        for i in range(inner.size()):
            yield from _relations(inner.apply(i))


def tables_read(spark: SparkSession, sql: str) -> set[str]:
    """Names, in lower case, of the tables outside a statement that it reads."""
    parsed = spark._jsparkSession.sessionState().sqlParser().parsePlan(sql)
    analysis = spark.sparkContext._jvm.org.apache.spark.sql.catalyst.analysis
    return {name.lower() for name in _relations(analysis.CTESubstitution.apply(parsed))}


def ordered(spark: SparkSession, models: list[Model], tables: list[str]) -> list[Step]:
    """The models in an order in which they can run over ``tables``, whatever order they are given in."""
    names: dict[str, str] = {}
    for name in [*tables, *(m.name for m in models)]:
        if name.lower() in names:
            raise ValueError(f"two tables or models are named {name!r}")
        names[name.lower()] = name
    reads = {m.name: {names.get(t, t) for t in tables_read(spark, m.sql)} for m in models}
    for model, found in reads.items():
        if unknown := sorted(found - set(names.values())):
            raise MissingTable(f"model {model!r} reads {', '.join(unknown)}, which nobody provides")
    steps: list[Step] = []
    waiting = {m.name: m for m in sorted(models, key=lambda m: m.name)}
    number = 0
    while waiting:
        number += 1
        ready = [m for m in waiting.values() if not reads[m.name] & waiting.keys()]
        if not ready:
            raise CircularModels(f"models that read each other in a circle, or read such models: {', '.join(waiting)}")
        for model in ready:
            steps.append(Step(model, tuple(sorted(reads[model.name])), number))
            del waiting[model.name]
    return steps


def _remember(lake: Lake, built: dict[str, str]) -> None:
    rows = lake.spark.createDataFrame(sorted(built.items()), "model string, mark string")
    lake.write(rows.coalesce(1), *BUILT)


def run_graph(spark: SparkSession, models: list[Model], tables: dict[str, DataFrame], lake: Lake, version: str = "") -> DataFrame:
    """Bring the tables of all models up to date; one row per model: what it reads, its step, its rows, whether it ran.

    ``version`` names the state of the given ``tables``: pass a new one when their rows have changed. All faults in
    how models depend on each other are found before anything is written. A run that stops halfway is continued by the next.
    """
    steps = ordered(spark, models, list(tables))
    marks: dict[str, str] = {}
    for s in steps:
        behind = [[t, marks.get(t, version)] for t in s.reads]
        marks[s.model.name] = hashlib.sha256(json.dumps([s.model.sql, s.model.layer, behind]).encode()).hexdigest()
    before = {r.model: r.mark for r in lake.read(*BUILT).collect()} if lake.exists(*BUILT) else {}
    built = {name: mark for name, mark in before.items() if marks.get(name, mark) == mark}
    if built != before:
        _remember(lake, built)      # a table that is about to be replaced doesn't count as built
    register(tables)
    ran = set()
    for s in steps:
        name = s.model.name
        if name in built and lake.exists(s.model.layer, name):
            lake.read(s.model.layer, name).createOrReplaceTempView(name)
            continue
        run_model(spark, s.model, lake)
        ran.add(name)
        built[name] = marks[name]
        _remember(lake, built)
    return reduce(DataFrame.unionAll, [
        lake.read(s.model.layer, s.model.name).agg(F.count("*").alias("rows")).select(
            F.lit(s.model.name).alias("model"), F.array(*map(F.lit, s.reads)).cast("array<string>").alias("reads"),
            F.lit(s.number).alias("step"), "rows", F.lit(s.model.name in ran).alias("rerun"))
        for s in steps])
