"""Normalise drifting JSON records into linked all-text tables, in one pass over the response bodies.

Tables follow from the records themselves, so a key may be an object in one record and text in another:

- an object's keys recurse, adding the key to the column path (joined by ``__``); an empty object gives no column;
- an array becomes the child table ``<parent table>__<key path>``, also within other arrays. Elements that are objects fill columns,
  others the column ``value``;
- anything else is a leaf, JSON ``null`` included. Numbers keep the text that the response has: ``1.50`` and ``1e3`` stay as they are.

Child rows link to their parent by ``parent_id``: the record key ``<request_id>-<dt>`` for first-level arrays,
and ``<parent element's parent_id>-<its pos>`` below that.

Each body is parsed in Python, as Spark's own JSON types drop how a number was written.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEPARATOR = "__"
TOGETHER = 10_000       # rows sent back to Spark at once


class _Number(str):
    """A number as it was written."""


def _not_json(name: str):
    raise ValueError(f"{name} is not JSON")


_DECODER = json.JSONDecoder(parse_float=_Number, parse_int=_Number, parse_constant=_not_json)


class Row(NamedTuple):
    """A row of a table: a record, or an element of an array."""

    table: str
    parent_id: str | None
    pos: int | None             # None for records
    columns: dict[str, str | None]
    is_value: bool              # neither an object nor an array


def table_rows(record: object, table: str, key: str | None) -> Iterator[Row]:
    """The record's own row and those of all arrays in it."""
    rows = [(table, None, None, key, record)]
    while rows:
        name, parent_id, pos, key, node = rows.pop()
        columns: dict[str, str | None] = {}
        values = [((), node)]
        while values:
            path, value = values.pop()
            if isinstance(value, dict):
                values += [((*path, k), v) for k, v in value.items()]
            elif isinstance(value, list):
                child = name + SEPARATOR + SEPARATOR.join(path)
                rows += [(child, key, i, key and f"{key}-{i}", element) for i, element in enumerate(value)]
            else:
                text = value if value is None else str(value).lower() if isinstance(value, bool) else str(value)
                column = SEPARATOR.join(path) if path else "value"
                columns[column] = columns.get(column) if text is None else text     # two paths may give one name
        yield Row(name, parent_id, pos, columns, not isinstance(node, (dict, list)))


def page_records(body: str) -> list:
    """The elements of ``list`` of a usable body; none if it is not a JSON object with such an array."""
    try:
        page = _DECODER.decode(body)
    except (ValueError, RecursionError):
        return []
    records = page.get("list") if isinstance(page, dict) else None
    return records if isinstance(records, list) else []


def record_key(request_id: int, record: object) -> str | None:
    """``<request_id>-<dt>``, or None without a whole number ``dt``."""
    dt = record.get("dt") if isinstance(record, dict) else None
    return f"{request_id}-{int(dt)}" if isinstance(dt, _Number) and dt.lstrip("-").isdigit() else None


def _each_record(pages: DataFrame, read: Callable[[int, str, int, object], Iterator[tuple]], schema: str) -> DataFrame:
    """Rows that ``read`` makes of request_id, endpoint, position and record."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for request_id, endpoint, body in zip(*batch.columns):
                request_id, endpoint = request_id.as_py(), endpoint.as_py()
                for pos, record in enumerate(page_records(body.as_py() or "")):
                    yield from read(request_id, endpoint, pos, record)

    return _from_rows(pages.where("http_status = 200").select("request_id", "endpoint", "body"), rows, schema)


def _from_rows(df: DataFrame, rows: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple]], schema: str) -> DataFrame:
    empty = df.sparkSession.createDataFrame([], schema)
    types = {"string": pa.string(), "bigint": pa.int64(), "int": pa.int32()}
    fields = [(name, types[kind]) for name, kind in empty.dtypes]

    def batches(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch() -> pa.RecordBatch:
            columns = list(zip(*waiting)) or [()] * len(fields)
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, (_, t) in zip(columns, fields)], [n for n, _ in fields])

        waiting = []
        for row in rows(found):
            waiting.append([v.encode("utf-8", "replace").decode() if isinstance(v, str) else v for v in row])
            if len(waiting) == TOGETHER:
                yield batch()
                waiting = []
        yield batch()

    return df.mapInArrow(batches, empty.schema)


def discovered_columns(pages: DataFrame) -> DataFrame:
    """endpoint, table_name, column_name and in how many of the table's rows the column is filled."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        filled: Counter = Counter()
        for batch in batches:
            for endpoint, body in zip(*batch.columns):
                endpoint = endpoint.as_py()
                for record in page_records(body.as_py() or ""):
                    for row in table_rows(record, endpoint, None):
                        for column, text in row.columns.items():
                            filled[endpoint, row.table, column] += text is not None
        yield from ((*column, n) for column, n in filled.items())

    usable = pages.where("http_status = 200").select("endpoint", "body")
    counted = _from_rows(usable, count, "endpoint string, table_name string, column_name string, filled bigint")
    return counted.groupBy("endpoint", "table_name", "column_name").agg(F.sum("filled").alias("filled"))


def child_rows(pages: DataFrame) -> DataFrame:
    """endpoint, table_name, parent_id, pos and value of every element of every array."""
    def read(request_id, endpoint, pos, record):
        for row in table_rows(record, endpoint, record_key(request_id, record)):
            if row.pos is not None:
                yield endpoint, row.table, row.parent_id, row.pos, row.columns["value"] if row.is_value else None

    return _each_record(pages, read, "endpoint string, table_name string, parent_id string, pos int, value string")


def root_table(pages: DataFrame) -> DataFrame:
    """The records themselves: endpoint, request_id, pos, and a text column for each leaf that any record has.

    Names that differ only in case are one column, as Spark takes them for the same.
    """
    found = discovered_columns(pages).where("table_name = endpoint").select("column_name").distinct().collect()    # names only
    names = list({r.column_name.lower(): r.column_name for r in sorted(found)}.values())
    places = {name.lower(): i for i, name in enumerate(names)}

    def read(request_id, endpoint, pos, record):
        values = [None] * len(names)
        for column, text in next(table_rows(record, endpoint, None)).columns.items():
            place = places[column.lower()]
            values[place] = values[place] if text is None else text
        yield endpoint, request_id, pos, *values

    quoted = ", ".join(f"`{name.replace('`', '``')}` string" for name in names)
    return _each_record(pages, read, "endpoint string, request_id bigint, pos int" + (quoted and ", " + quoted))
