"""Flattening nested records into linked text tables."""

import json

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from aerolith.operators.normalize import FlattenCollision, flatten


def frame(spark, scratch, records):
    path = scratch / "records.json"
    path.write_text("\n".join(json.dumps(r) for r in records))
    return spark.read.option("primitivesAsString", True).json(str(path))


def test_every_array_gets_a_table(spark, scratch):
    df = frame(spark, scratch, [{"k": 1, "a": [{"x": 1}], "b": [{"y": 2}], "c": {"d": [{"z": 3}]}}])
    tables = flatten(df, "t", key_columns=("k",))
    assert sorted(tables) == ["t", "t__a", "t__b", "t__c__d"]
    assert tables["t__c__d"].first().z == "3"
    assert tables["t__c__d"].first().parent_id == "1"


def test_scalar_arrays_and_grandchildren(spark, scratch):
    df = frame(spark, scratch, [{"k": 7, "tags": ["p", "q"], "items": [{"n": [10, 11]}, {"n": [12]}]}])
    tables = flatten(df, "t", key_columns=("k",))
    assert sorted(r.value for r in tables["t__tags"].collect()) == ["p", "q"]
    items = tables["t__items"].collect()
    grand = tables["t__items__n"].collect()
    assert {r.parent_id for r in items} == {"7"}
    assert sorted((r.parent_id, r.value) for r in grand) == [("7-0", "10"), ("7-0", "11"), ("7-1", "12")]


def test_leaves_render_as_source_text(spark, scratch):
    path = scratch / "r.json"
    path.write_text('{"k": 1, "a": null, "b": true, "c": 1.50}')
    df = spark.read.option("primitivesAsString", True).json(str(path))
    row = flatten(df, "t", key_columns=("k",))["t"].first()
    assert (row.a, row.b, row.c) == (None, "true", "1.50")


def test_missing_object_gives_null_leaves(spark, scratch):
    df = frame(spark, scratch, [{"id": 1, "o": {"id": 9}}, {"id": 2}])
    rows = {r.id: r.o__id for r in flatten(df, "t", key_columns=("id",))["t"].collect()}
    assert rows == {"1": "9", "2": None}


def test_expected_columns_are_padded_and_sorted(spark, scratch):
    df = frame(spark, scratch, [{"k": 1, "b": 2}])
    t = flatten(df, "t", key_columns=("k",), expected=("rain__1h",))["t"]
    assert t.columns == ["b", "k", "rain__1h"]
    assert t.first().rain__1h is None


def test_colliding_names_raise(spark):
    df = spark.createDataFrame([(1, (2,), 3)], "k int, a struct<b:int>, a__b int")
    with pytest.raises(FlattenCollision):
        flatten(df, "t", key_columns=("k",))


records = st.lists(
    st.fixed_dictionaries({
        "k": st.integers(0, 10**6),
        "m": st.one_of(st.none(), st.fixed_dictionaries({"v": st.integers(-5, 5)})),
        "arr": st.lists(st.fixed_dictionaries({"x": st.integers(0, 9), "tags": st.lists(st.text("ab", max_size=2),
                                                                                          max_size=3)}), max_size=4),
    }),
    min_size=1, max_size=8,
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(records)
def test_flattening_properties(spark, records):
    schema = "k bigint, m struct<v:bigint>, arr array<struct<x:bigint,tags:array<string>>>"
    df = spark.createDataFrame([(r["k"], r["m"], r["arr"]) for r in records], schema)
    tables = flatten(df, "t", key_columns=("k",))
    assert tables["t"].count() == len(records)
    assert tables["t__arr"].count() == sum(len(r["arr"]) for r in records)
    assert tables["t__arr__tags"].count() == sum(len(a["tags"]) for r in records for a in r["arr"])
    # every child row links to an existing parent row
    parents = tables["t"].select(F.col("k").alias("parent_id"))
    assert tables["t__arr"].join(parents, "parent_id", "left_anti").count() == 0
    child_keys = tables["t__arr"].select("parent_id").distinct()
    assert child_keys.count() <= len(records)


def test_nested_get_is_null_or_raises_for_missing_paths(spark, scratch):
    from aerolith.operators.normalize import MissingPath, nested_get

    df = frame(spark, scratch, [{"id": 1, "o": {"id": 9}}, {"id": 2}])
    got = sorted(df.select(nested_get(df, ("o", "id")).alias("v")).collect(), key=lambda r: str(r.v))
    assert [r.v for r in got] == ["9", None]
    assert df.select(nested_get(df, ("o", "nope")).alias("v")).first().v is None
    with pytest.raises(MissingPath):
        nested_get(df, ("o", "nope"), safe=False)
