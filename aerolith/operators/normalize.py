"""JSON-to-relational normalisation of nested records.

A nested record set becomes linked flat tables:

- the root table has one column per leaf, named by its key path joined with ``__``
  (``main.temp`` -> ``main__temp``); an empty object gives no column;
- every array becomes a child table ``<parent>__<key path>``, one row per element
  (an empty or NULL array gives none), linked by ``parent_id``: the root keys joined
  with ``-`` for a first-level array, the element's ``parent_id`` and position for
  an array inside an array element; arrays of scalars give a ``value`` column;
- every leaf is rendered as text: numbers and booleans as their source token, NULL
  stays NULL.

The work is a walk of the *schema* on the driver that emits one ``select`` per table;
rows never leave the executors, and no table needs a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from aerolith.functions import surrogate_key

SEPARATOR = "__"


class FlattenCollision(ValueError):
    """Two different leaves flatten to the same column name."""


@dataclass
class Leaf:
    path: tuple[str, ...]
    data_type: DataType

    @property
    def name(self) -> str:
        return SEPARATOR.join(self.path)


@dataclass
class TableShape:
    """Leaves of one table and the arrays that hang below it."""

    leaves: list[Leaf] = field(default_factory=list)
    arrays: list[tuple[tuple[str, ...], DataType]] = field(default_factory=list)


def discover(schema: DataType, prefix: tuple[str, ...] = ()) -> TableShape:
    """Walk a schema: structs recurse, arrays are set aside, everything else is a leaf."""
    shape = TableShape()
    if isinstance(schema, StructType):
        for f in schema.fields:
            sub = discover(f.dataType, prefix + (f.name,))
            shape.leaves += sub.leaves
            shape.arrays += sub.arrays
    elif isinstance(schema, ArrayType):
        shape.arrays.append((prefix, schema.elementType))
    else:
        shape.leaves.append(Leaf(prefix, schema))
    return shape


def _get(base: Column, path: tuple[str, ...]) -> Column:
    out = base
    for key in path:
        out = out.getField(key)
    return out


class MissingPath(KeyError):
    """A key path that the records' schema does not have."""


def nested_get(df: DataFrame, path: tuple[str, ...], safe: bool = True) -> Column:
    """The value at a key path of a nested DataFrame.

    A path outside the schema gives NULL in safe mode and raises :class:`MissingPath`
    otherwise; a missing object *value* (a NULL struct) always gives NULL.
    """
    data_type: DataType = df.schema
    for key in path:
        fields = {f.name: f.dataType for f in data_type.fields} if isinstance(data_type, StructType) else {}
        if key not in fields:
            if safe:
                return F.lit(None)
            raise MissingPath(".".join(path))
        data_type = fields[key]
    return _get(F.col(f"`{path[0]}`"), path[1:])


def as_text(c: Column, data_type: DataType) -> Column:
    """Render a leaf as text: the source token for numbers and booleans, JSON for maps."""
    if isinstance(data_type, MapType):
        return F.to_json(c)
    return c.cast("string")


def _check_names(table: str, names: list[str]) -> None:
    seen: dict[str, str] = {}
    for n in names:
        folded = n.lower()
        if folded in seen:
            raise FlattenCollision(f"table {table}: columns {seen[folded]!r} and {n!r} flatten to the same name")
        seen[folded] = n


def flatten(
    df: DataFrame,
    table: str,
    key_columns: tuple[str, ...] = ("path", "dt"),
    expected: tuple[str, ...] = (),
    sort_columns: bool = True,
) -> dict[str, DataFrame]:
    """Split a nested DataFrame into a root table and one table per array, all as text.

    ``expected`` names root columns that must exist even when no record has them
    (they are padded with NULL). Returns ``{table name: DataFrame}``.
    """
    for k in key_columns:
        if k not in df.columns:
            raise ValueError(f"key column {k!r} missing from {table}")
    tables: dict[str, DataFrame] = {}
    root_shape = discover(df.schema)
    names = [leaf.name for leaf in root_shape.leaves]
    _check_names(table, names + [e for e in expected if e not in names])
    cols = {leaf.name: as_text(_get(F.col(f"`{leaf.path[0]}`"), leaf.path[1:]), leaf.data_type).alias(leaf.name)
            for leaf in root_shape.leaves}
    for e in expected:
        cols.setdefault(e, F.lit(None).cast("string").alias(e))
    order = sorted(cols) if sort_columns else list(cols)
    tables[table] = df.select(*[cols[n] for n in order])

    if root_shape.arrays:
        parent_key = surrogate_key(*[F.col(k) for k in key_columns])
        for path, element_type in root_shape.arrays:
            array_col = _get(F.col(f"`{path[0]}`"), path[1:])
            _flatten_array(df, array_col, parent_key, element_type, f"{table}{SEPARATOR}{SEPARATOR.join(path)}",
                           tables, sort_columns)
    return tables


def _flatten_array(df: DataFrame, array_col: Column, parent_key: Column, element_type: DataType,
                   table: str, tables: dict[str, DataFrame], sort_columns: bool) -> None:
    """Explode one array into its table, then recurse into arrays inside its elements."""
    if table in tables:
        raise FlattenCollision(f"two arrays flatten to table {table}")
    exploded = df.select(parent_key.alias("__parent"), F.posexplode(array_col).alias("__pos", "__el"))
    shape = discover(element_type)
    el = F.col("__el")
    if isinstance(element_type, (StructType, ArrayType)):
        cols = {leaf.name: as_text(_get(el, leaf.path), leaf.data_type).alias(leaf.name) for leaf in shape.leaves}
    else:
        cols = {"value": as_text(el, element_type).alias("value")}
    _check_names(table, list(cols) + ["parent_id"])
    order = sorted(cols) if sort_columns else list(cols)
    tables[table] = exploded.select(*[cols[n] for n in order], F.col("__parent").alias("parent_id"))
    child_key = surrogate_key(F.col("__parent"), F.col("__pos"))
    for path, sub_type in shape.arrays:
        if not path:  # an array directly inside an array has no key of its own
            continue
        _flatten_array(exploded, _get(el, path), child_key, sub_type, f"{table}{SEPARATOR}{SEPARATOR.join(path)}",
                       tables, sort_columns)


def stamp(tables: dict[str, DataFrame], run_id: str, run_time_text: str,
          id_column: str = "staged_id", time_column: str = "staged_at") -> dict[str, DataFrame]:
    """Add the run id and one staging time, identical on every row of every table."""
    return {
        name: df.withColumns({id_column: F.lit(run_id), time_column: F.lit(run_time_text)})
        for name, df in tables.items()
    }
