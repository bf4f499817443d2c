"""Exact de-duplication of texts, safe against a text that makes up a large part of the corpus.

Copies are merged in three steps, each comparing whole contents: within an Arrow batch before
anything is shuffled; within (digest, salt) groups, so copies of one text are spread over
``salts`` tasks; and between the salts' winners, of which a text has at most ``salts``.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolith.llm.storage import documents, map_texts, stored

SALTS = 32
SPACES = b" \t\n\x0b\x0c\r"
MERGED = "digest binary, content binary, doc_id long, n_chars long, members array<long>"


def _merge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per different content of a batch: its winner, and the ids of all its copies.

    The content travels compressed. Equal contents give equal frames, as all executors run
    one zstandard version and level, so comparing frames compares the whole contents.
    """
    pack = zstandard.ZstdCompressor(level=1).compress
    for batch in batches:
        groups: dict[bytes, list] = {}
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            text = text.as_py() or ""
            content = text.encode().translate(None, SPACES)
            key = hashlib.sha256(content).digest()
            same = groups.setdefault(key, [])
            packed = pack(content)
            group = next((g for g in same if g[0] == packed), None)
            if group is None:
                same.append(group := [packed, doc_id, len(text), []])
            elif (-len(text), doc_id is None, doc_id or 0) < (-group[2], group[1] is None, group[1] or 0):
                group[1:3] = doc_id, len(text)
            group[3].append(doc_id)
        rows = [(key, *group) for key, same in groups.items() for group in same]
        types = (pa.binary(), pa.binary(), pa.int64(), pa.int64(), pa.list_(pa.int64()))
        columns = list(zip(*rows)) or [()] * 5
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                         ["digest", "content", "doc_id", "n_chars", "members"])


def exact_duplicates(docs: DataFrame, salts: int = SALTS) -> DataFrame:
    """Group texts that are equal once all of ``[\\x20\\x09-\\x0D]`` is deleted, and keep one of each.

    Reads ``doc_id`` and ``text``; other columns are ignored. Returns one row per input row:
    doc_id, keep_id (the longest original text, then the smallest doc_id), group_size, kept,
    text_sha256 (of the text without white space). A NULL text counts as empty, and all empty
    texts are copies of each other. A NULL doc_id is only kept if its group has no other.
    Rows that repeat a doc_id with the same text are all marked like that document.
    """
    local = docs.select(F.col("doc_id").cast("long"), "text").transform(map_texts, _merge_batches, MERGED)
    copies = Window.partitionBy("digest", "salt", "content")
    rank = F.struct("n_chars", (-F.col("doc_id")).alias("minus_id"))
    salted = (
        local.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(salts)))
        .withColumn("best", F.max(rank).over(copies))
        .withColumn("copies", F.sum(F.size("members")).over(copies))
        .withColumn("winner", F.row_number().over(copies.orderBy(F.desc("n_chars"), F.asc_nulls_last("doc_id"))) == 1)
        .select("digest", "members", (-F.col("best.minus_id")).alias("salt_id"), "best", "copies", "winner",
                F.when(F.col("winner"), F.col("content")).alias("content"))
    )
    salted = stored(salted, "salted-copies")
    groups = (
        salted.where("winner").groupBy("digest", "content")
        .agg(F.max("best").alias("best"), F.sum("copies").alias("group_size"), F.collect_list(
            F.struct("salt_id")).alias("salt_ids"))
        .select("digest", (-F.col("best.minus_id")).alias("keep_id"), "group_size", F.explode("salt_ids").alias("s"))
        .select(F.col("digest").alias("of_digest"), F.col("s.salt_id").alias("of_salt_id"), "keep_id", "group_size")
    )
    return (
        salted.select("digest", "salt_id", "members")
        .join(groups, (F.col("digest") == F.col("of_digest")) & F.col("salt_id").eqNullSafe(F.col("of_salt_id")))
        .select(F.explode("members").alias("doc_id"), "keep_id", "group_size", F.lower(F.hex("digest")).alias("text_sha256"))
        .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                "text_sha256")
    )


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy that stays for it."""
    return exact_duplicates(documents(spark, folder))
