"""Models in any order: what they read, in which order they run, and what an edit makes run again."""

import pytest

from aerolith.plans.chain import Model
from aerolith.plans.graph import CircularModels, MissingTable, ordered, run_graph, tables_read
from aerolith.plans.lake import Lake

MODELS = [
    Model("total", "SELECT sum(y) AS total FROM Doubled", "gold"),
    Model("doubled", "WITH s AS (SELECT x FROM src) SELECT x * 2 AS y FROM s", "silver"),
    Model("other", "SELECT 'from doubled' AS note, x FROM src -- not from total", "silver"),
]


def test_only_outside_tables_count_as_read(spark):
    sql = """WITH a AS (SELECT * FROM Foo /* from zz */), b AS (SELECT * FROM a WHERE x IN (SELECT y FROM bar))
             SELECT 'from q', (SELECT max(z) FROM baz) FROM B JOIN db.t2 USING (k) WHERE EXISTS (SELECT 1 FROM a)"""
    assert tables_read(spark, sql) == {"foo", "bar", "baz", "db.t2"}
    assert tables_read(spark, "WITH src AS (SELECT * FROM src) SELECT * FROM src") == {"src"}


def test_an_edit_reruns_what_is_behind_it(spark, scratch):
    tables, lake = {"src": spark.createDataFrame([(1,), (2,)], "x int")}, Lake(spark, str(scratch / "lake"))

    def run(models, version=""):
        return {r.model: (list(r.reads), r.step, r.rows, r.rerun) for r in run_graph(spark, models, tables, lake, version).collect()}

    def files(layer, name):
        return sorted(p.name for p in (scratch / "lake" / layer / f"{name}.parquet").iterdir())

    assert run(MODELS) == {"doubled": (["src"], 1, 2, True), "other": (["src"], 1, 2, True), "total": (["doubled"], 2, 1, True)}
    untouched = files("silver", "other")
    assert not any(r[3] for r in run(MODELS[::-1]).values())
    tripled = [Model("doubled", "SELECT x * 3 AS y FROM src", "silver"), *MODELS[::2]]
    assert {m for m, r in run(tripled).items() if r[3]} == {"doubled", "total"}
    assert lake.read("gold", "total").first().total == 9
    assert files("silver", "other") == untouched
    assert all(r[3] for r in run(tripled, version="new rows").values())


def test_a_stopped_run_is_continued(spark, scratch):
    tables, lake = {"src": spark.createDataFrame([(1,), (0,)], "x int")}, Lake(spark, str(scratch / "lake"))
    broken = [MODELS[1], Model("total", "SELECT sum(1 / y) AS total FROM doubled", "gold")]
    with pytest.raises(RuntimeError, match="total"):
        run_graph(spark, broken, tables, lake)
    mended = run_graph(spark, MODELS[:2], tables, lake)
    assert {r.model: r.rerun for r in mended.collect()} == {"doubled": False, "total": True}


def test_faults_are_found_before_anything_is_written(spark, scratch):
    tables, lake = {"src": spark.createDataFrame([(1,)], "x int")}, Lake(spark, str(scratch / "lake"))
    circle = [Model("a", "SELECT * FROM b", "gold"), Model("b", "SELECT * FROM a", "gold"), MODELS[1]]
    with pytest.raises(CircularModels, match="a, b"):
        run_graph(spark, circle, tables, lake)
    with pytest.raises(MissingTable, match="nowhere"):
        run_graph(spark, [MODELS[1], Model("a", "SELECT * FROM nowhere", "gold")], tables, lake)
    with pytest.raises(ValueError, match="named 'SRC'"):
        ordered(spark, [Model("SRC", "SELECT 1", "gold")], ["src"])
    assert not (scratch / "lake").exists()
