"""Intermediate tables in the folder that the driver and all executors share."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession

from aerolith.session import ensure_checkpoint_dir, shared_dir, unique_path

BATCH_BYTES = 8 << 20


def shared_path(spark: SparkSession, name: str) -> str:
    """A new path for one run, below the folder that ``spark.checkpoint.dir`` names.

    Where that setting is absent, a local session gets a temporary folder. On a cluster that is an error, as each
    machine would write to a folder of its own.
    """
    root = shared_dir(spark)
    if not root:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = ensure_checkpoint_dir(spark, tempfile.mkdtemp(prefix="aerolith-"))
    return unique_path(root, name)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and read it back, so later steps neither recompute it nor lose it with an executor."""
    path = shared_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_texts(df: DataFrame, function, schema) -> DataFrame:
    """``mapInArrow`` in batches of at most BATCH_BYTES, whatever the length of the texts.

    Spark reads the setting when the query runs, so it stays set for the session.
    """
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return df.mapInArrow(function, schema)


def _pack_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pack = zstandard.ZstdCompressor(level=1).compress
    for batch in batches:
        texts = [pack((t.as_py() or "").encode()) for t in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.binary())], ["doc_id", "packed"])


def packed_texts(docs: DataFrame) -> DataFrame:
    """doc_id and the zstandard-compressed UTF-8 text, which takes half the room of a text in a shuffle."""
    return docs.select("doc_id", "text").transform(map_texts, _pack_texts, "doc_id long, packed binary")


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def only(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id is one of ``kept``, with all their columns."""
    ids = kept.select(kept["doc_id"].alias("_kept_id")).distinct()
    return docs.join(ids, docs["doc_id"].eqNullSafe(ids["_kept_id"]), "left_semi")
