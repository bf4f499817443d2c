"""Quality rules: plain counts of each text, and how much it reads like trusted text.

The second judgement compares two multinomials over hashed n-grams of characters, one of trusted
documents and one of the raw corpus. A text's score is its log-likelihood ratio divided
by its number of n-grams; texts below a fixed threshold are rejected. The n-grams are of four
bytes, so the score works alike for every language and sees punctuation, case and layout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolith.llm.storage import documents, map_texts
from aerolith.llm.texts import text_slices, windows, word_slices

BUCKETS = 1 << 14
TRUSTED_DOCUMENTS = 20_000
THRESHOLD = -0.25
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOLS = b"#*$%&|<>"
COUNTS = "bucket int, raw long, trusted long"
JUDGED = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "base_failed boolean, kept boolean, trust double")


def gram_buckets(data: np.ndarray) -> np.ndarray:
    """The bucket of the 4-gram at each byte but the last three."""
    wide = data.astype(np.uint32)
    grams = wide[:-3] | wide[1:-2] << 8 | wide[2:-1] << 16 | wide[3:] << 24
    return (grams * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKETS.bit_length() + 1)


def _text_grams(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, buckets, and bounds of each text's own n-grams, slice by slice."""
    for row, data, offsets in text_slices(column):
        buckets = gram_buckets(data) if len(data) > 3 else np.empty(0, np.uint32)
        yield row, buckets, offsets


def _own_grams(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of the n-grams that lie within one text."""
    return offsets[:-1], np.maximum(offsets[1:] - 3, offsets[:-1])


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, BUCKETS), np.int64)
    for batch in batches:
        trusted = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
        for row, buckets, offsets in _text_grams(batch.column(0)):
            begins, ends = _own_grams(offsets)
            steps = np.zeros(len(buckets) + 1, np.int8)
            np.add.at(steps, np.minimum(begins, len(buckets)), 1)
            np.add.at(steps, np.minimum(ends, len(buckets)), -1)
            own = np.cumsum(steps[:-1], dtype=np.int8) > 0
            counts[0] += np.bincount(buckets[own], minlength=BUCKETS)
            chosen = np.repeat(trusted[row:row + len(begins)], np.diff(offsets))[:len(buckets)]
            counts[1] += np.bincount(buckets[own & chosen], minlength=BUCKETS)
    used = np.flatnonzero(counts[0])
    yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), *map(pa.array, counts[:, used])],
                                     ["bucket", "raw", "trusted"])


def trust_ratios(docs: DataFrame, trusted_ids: DataFrame, trusted_documents: int = TRUSTED_DOCUMENTS) -> np.ndarray:
    """log P(n-gram | trusted) / P(n-gram | raw) for each bucket, with add-one smoothing.

    The raw multinomial counts all documents. The trusted one takes those of ``trusted_ids``
    (column ``doc_id``), or the ``trusted_documents`` with the smallest id hashes if there are more.
    """
    chosen = (trusted_ids.select(F.col("doc_id").alias("trusted_id")).dropna().distinct()
              .orderBy(F.xxhash64("trusted_id"), "trusted_id").limit(trusted_documents))
    marked = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("trusted_id"), "left")
    rows = (marked.select("text", F.col("trusted_id").isNotNull().alias("trusted"))
            .transform(map_texts, _count_grams, COUNTS).groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("trusted").alias("trusted")).toPandas())
    counts = np.ones((2, BUCKETS))
    counts[:, rows["bucket"].to_numpy(np.int64)] += rows[["raw", "trusted"]].to_numpy(np.float64).T
    logs = np.log(counts / counts.sum(axis=1, keepdims=True))
    return (logs[1] - logs[0]).astype(np.float32) if rows["trusted"].sum() else np.zeros(BUCKETS, np.float32)


def trust_scores(column: pa.Array, ratios: np.ndarray) -> np.ndarray:
    """Mean log-likelihood ratio of each text's n-grams; 0 for texts without any."""
    scores = np.zeros(len(column))
    for row, buckets, offsets in _text_grams(column):
        sums = np.append(0, np.cumsum(ratios[buckets], dtype=np.float64))
        begins, ends = _own_grams(offsets)
        totals = sums[np.minimum(ends, len(buckets))] - sums[np.minimum(begins, len(buckets))]
        scores[row:row + len(begins)] = totals / np.maximum(ends - begins, 1)
    return scores


def text_counts(column: pa.Array) -> np.ndarray:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of each text, as columns."""
    counts = np.zeros((len(column), 5), np.int64)
    for words in word_slices(column, fold_case=False):
        rows = slice(words.first_row, words.first_row + words.texts)
        data = words.data
        marks = np.zeros((2, len(data) + 1), np.int64)
        np.cumsum((data & 0xC0) != 0x80, out=marks[0, 1:])             # code points so far
        np.cumsum(np.isin(data, np.frombuffer(SYMBOLS, np.uint8)), out=marks[1, 1:])
        chars = np.append(0, np.cumsum(marks[0, words.ends] - marks[0, words.starts]))
        counts[rows, 0] = np.diff(words.bounds)
        counts[rows, 1] = np.diff(chars[words.bounds])
        counts[rows, 2] = np.diff(marks[1, words.offsets])
        counts[rows, 4] = np.diff(np.append(0, np.cumsum(_repeated(words)))[words.bounds])
        raw, edges = data.tobytes(), words.offsets.tolist()
        for row, (begin, end) in enumerate(zip(edges, edges[1:]), words.first_row):
            lines = [line for line in raw[begin:end].split(b"\n") if line and not line.isspace()]
            counts[row, 3] = len(lines) - len(set(lines))
    return counts


def _repeated(words) -> np.ndarray:
    """Which words lie in a window of three words that its text has at least twice."""
    hashes, first = windows(words, 3)
    covered = np.zeros(len(words.hashes) + 3, bool)
    keys = hashes ^ (words.text_of_word()[first].astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    again = first[order[np.append(same, False) | np.append(False, same)]] if len(order) else first
    for step in range(3):
        covered[again + step] = True
    return covered[:len(words.hashes)]


def verdicts(column: pa.Array, ratios: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Counts, base failures, trust scores and final verdicts of a column of texts."""
    counts = text_counts(column)
    failed = (counts[:, 0] < MIN_WORDS) | (100 * counts[:, 4] > MAX_REPEATED_PERCENT * counts[:, 0])
    trust = trust_scores(column, ratios)
    return counts, failed, trust, ~failed & (trust >= threshold)


def judge_quality(docs: DataFrame, trusted_ids: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Counts, trust score and verdict of every document.

    A document fails the base rules with under 50 words, or with more than half of its words in
    repeated three-word windows. ``kept`` also needs a trust score of at least ``threshold``.
    Reads ``doc_id`` and ``text``; a NULL text counts as empty and fails. Repeated rows are judged
    each. Without trusted documents every score is 0, so the base rules decide alone.
    """
    ratios = trust_ratios(docs, trusted_ids)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, failed, trust, kept = verdicts(batch.column(1), ratios, threshold)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, np.ascontiguousarray(counts.T)), *map(pa.array, (failed, kept, trust))],
                ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                 "kept", "trust"])

    return docs.select(F.col("doc_id").cast("long"), "text").transform(map_texts, judge, JUDGED)


def good_documents(docs: DataFrame, trusted_ids: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that ``judge_quality`` keeps, with all their columns."""
    ratios, text = trust_ratios(docs, trusted_ids), docs.columns.index("text")

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(verdicts(batch.column(text), ratios, threshold)[3]))

    return docs.transform(map_texts, choose, docs.schema)


def trusted_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Ids of the documents that reviewers marked as good."""
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet")
    return labels.where((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).select("doc_id")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality verdict on every document."""
    return judge_quality(documents(spark, folder), trusted_documents(spark, folder))
