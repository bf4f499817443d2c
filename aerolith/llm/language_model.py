"""Scores texts by a unigram model and by a hashed maximum-entropy model with class-factored softmax.

The maximum-entropy model predicts the class of the next word, one of CLASSES by the word's ending, from hashed
features: the word before, the classes of the two words before, and a skip feature, the
classes of the two before those. Within its class a word has only its own frequency as a feature, for which
the best weights follow from the counts. Class weights are trained by stochastic gradients in every task
over all training texts, then averaged.

Word counts are never gathered in one place. The corpus is stored in blocks, each with the set of
its words; a join brings each block the counts of just these words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolith.llm.storage import documents, map_texts, stored
from aerolith.llm.texts import Words, mix, word_slices

CLASSES = 32            # 0: the end of a text; also what stands before its first word
WORD_ROWS = 4096        # hashed features of the word before
ROWS = WORD_ROWS + 2 * CLASSES**2
STEP_TOKENS = 8192      # per gradient step
RATE = 0.5
PART_ROWS = 512         # of the weights, summed together
MERGED_PARTS = 500      # weights of so many tasks are summed at once
BLOCK_BYTES = 12 << 20
END_WORD = 1
BLOCKS = "block long, doc_ids array<long>, held_out array<boolean>, packed binary, words array<long>"
COUNTS = "word long, class int, n long"
SCORES = ("doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, "
          "score double")


def tokens(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hash, class and text of every token of a slice; each text closes with END_WORD of class 0."""
    text = words.text_of_word()
    ends = words.bounds[1:] + np.arange(words.texts)
    inner = np.arange(len(text)) + text
    hashes = np.full(len(text) + words.texts, END_WORD, np.uint64)
    classes = np.zeros(len(hashes), np.int64)
    texts = np.empty(len(hashes), np.int64)
    hashes[inner] = words.hashes
    last = words.data[words.ends - 1].astype(np.uint64)
    before = words.data[np.maximum(words.ends - 2, words.starts)].astype(np.uint64)
    classes[inner] = (mix(last << np.uint64(8) | before) % np.uint64(CLASSES - 1)).astype(np.int64) + 1
    texts[inner], texts[ends] = text, np.arange(words.texts)
    return hashes, classes, texts


def features(hashes: np.ndarray, classes: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """The three weight rows that apply to each token."""
    padded = np.zeros((5, len(hashes)), np.int64)
    for back in range(1, 5):
        same = texts[back:] == texts[:-back]
        padded[back, back:] = np.where(same, classes[:-back], 0)
    before = np.zeros(len(hashes), np.int64)
    before[1:] = np.where(texts[1:] == texts[:-1], (hashes[:-1] % np.uint64(WORD_ROWS - 1)).astype(np.int64) + 1, 0)
    return np.stack([before, WORD_ROWS + padded[1] * CLASSES + padded[2],
                     WORD_ROWS + CLASSES**2 + padded[3] * CLASSES + padded[4]]).astype(np.uint16)


def class_logs(weights: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Natural logarithm of each class's probability, for each token."""
    energy = weights[rows[0]] + weights[rows[1]] + weights[rows[2]]
    energy -= energy.max(axis=1, keepdims=True)
    return energy - np.log(np.exp(energy).sum(axis=1, keepdims=True))


def gradient_step(weights: np.ndarray, squares: np.ndarray, rows: np.ndarray, classes: np.ndarray) -> None:
    """Move the weights along the gradient of one batch, each row at a rate of its own."""
    error = np.exp(class_logs(weights, rows))
    error[np.arange(len(classes)), classes] -= 1
    for feature in rows:
        order = np.argsort(feature, kind="stable")
        ordered = feature[order]
        starts = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
        gradient = np.add.reduceat(error[order], starts)
        at = ordered[starts]
        squares[at] += (gradient**2).mean(axis=1)
        weights[at] -= RATE * gradient / np.sqrt(squares[at] + 1e-6)[:, None]


def _train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One pass of gradient steps over a task's training texts; returns its weights and how often each row was used."""
    weights, squares = np.zeros((ROWS, CLASSES), np.float32), np.zeros(ROWS, np.float32)
    used = np.zeros(ROWS, np.float32)
    for batch in batches:
        for words in word_slices(batch.column(0)):
            hashes, classes, texts = tokens(words)
            rows = features(hashes, classes, texts)
            for at in range(0, len(hashes), STEP_TOKENS):
                part = rows[:, at:at + STEP_TOKENS]
                gradient_step(weights, squares, part, classes[at:at + STEP_TOKENS])
                used += np.bincount(part.ravel(), minlength=ROWS)
    parts = [np.column_stack([used[i:i + PART_ROWS], weights[i:i + PART_ROWS] * used[i:i + PART_ROWS, None]]).tobytes()
             for i in range(0, ROWS, PART_ROWS)] if used.any() else []
    yield pa.RecordBatch.from_arrays([pa.array(range(len(parts)), pa.int32()), pa.array(parts, pa.binary())],
                                     ["part", "sums"])


def _add_up(rows: pd.DataFrame) -> pd.DataFrame:
    total = sum(np.frombuffer(s, np.float32).astype(np.float64) for s in rows["sums"])
    return pd.DataFrame({"part": rows["part"].iloc[:1], "sums": [total.astype(np.float32).tobytes()]})


def train_classes(texts: DataFrame) -> np.ndarray:
    """The class weights, averaged over tasks by how often each saw a feature."""
    parts = stored(texts.transform(map_texts, _train, "part int, sums binary"), "class-weights")
    groups = max(1, parts.count() * PART_ROWS // ROWS // MERGED_PARTS)
    some = parts.groupBy("part", (F.xxhash64("sums") % groups).alias("some")).applyInPandas(_add_up, parts.schema)
    weights = np.zeros((ROWS, CLASSES), np.float32)
    for part, sums in some.groupBy("part").applyInPandas(_add_up, parts.schema).collect():  # ROWS in all
        table = np.frombuffer(sums, np.float32).reshape(-1, CLASSES + 1)
        weights[part * PART_ROWS:part * PART_ROWS + len(table)] = table[:, 1:] / np.maximum(table[:, :1], 1)
    return weights


def _signed(hashes: np.ndarray) -> pa.Array:
    return pa.array(hashes.view(np.int64))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [tokens(words)[:2] for words in word_slices(batch.column(0))]
        if found:
            hashes, first, counts = np.unique(np.concatenate([h for h, _ in found]), return_index=True, return_counts=True)
            classes = np.concatenate([c for _, c in found])[first]
            yield pa.RecordBatch.from_arrays([_signed(hashes), pa.array(classes, pa.int32()), pa.array(counts)],
                                             ["word", "class", "n"])


def _block(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """One block of whole texts, with the set of its words."""
    table = pa.Table.from_batches(batches).combine_chunks()
    sets = [np.unique(words.hashes) for batch in batches for words in word_slices(batch.column(2))]
    known = np.unique(np.concatenate([*sets, np.array([END_WORD], np.uint64)]))
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.select([2]).schema) as writer:
        writer.write_table(table.select([2]))
    name = int.from_bytes(np.random.default_rng().bytes(7), "little")
    return pa.RecordBatch.from_arrays(
        [pa.array([name]), pa.array([table.column(0).to_pylist()], pa.list_(pa.int64())),
         pa.array([table.column(1).to_pylist()], pa.list_(pa.bool_())),
         pa.array([zstandard.ZstdCompressor(level=1).compress(sink.getvalue())]),
         pa.ListArray.from_arrays(pa.array([0, len(known)], pa.int32()), _signed(known))],
        ["block", "doc_ids", "held_out", "packed", "words"])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of about BLOCK_BYTES, or as large as the last text makes them."""
    waiting, size = [], 0
    for batch in batches:
        waiting.append(batch)
        size += batch.nbytes
        if size >= BLOCK_BYTES:
            yield _block(waiting)
            waiting, size = [], 0
    if size:
        yield _block(waiting)


def _word_logs(counts: np.ndarray, classes: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """log10 of each word's probability within its class; what is taken off known words goes to unknown ones."""
    n, different, single = totals[classes].T
    taken = 0.9 * (single + 0.5) / (different + 1)
    return np.log10(np.where(counts > 0, counts - taken, taken * (different + 1)) / (n + taken))


def score_texts(docs: DataFrame) -> DataFrame:
    """Score every text by the models of those that are not held out.

    Reads doc_id, text and held_out; other columns are ignored. Returns the columns of SCORES: counts and
    log10 probabilities of each text, with A to Z lower-cased. A NULL text is empty and has only its end.
    Repeated rows are counted and scored each. Without training texts all words are unknown.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("held_out", F.lit(False)).alias("held_out"), "text")
    training = docs.where("not held_out").select("text")
    weights = train_classes(training)
    counts = stored(training.transform(map_texts, _count_words, COUNTS).groupBy("word")
                    .agg(F.first("class").alias("class"), F.sum("n").alias("n")), "word-counts")
    totals = np.zeros((CLASSES, 3))
    for row in counts.groupBy("class").agg(F.sum("n"), F.count("*"), F.count_if(F.col("n") == 1)).collect():
        totals[row[0]] = row[1:]
    n, different = int(totals[:, 0].sum()), int(totals[:, 1].sum())

    blocks = stored(docs.transform(map_texts, _blocks, BLOCKS), "text-blocks")
    found = (blocks.select("block", F.explode("words").alias("word")).join(counts.select("word", "n"), "word")
             .groupBy("block").agg(F.collect_list(F.struct("word", "n")).alias("found"))
             .select("block", F.col("found.word").alias("known"), F.col("found.n").alias("counts")))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for row in range(batch.num_rows):
                doc_ids, held_out, packed, known, known_counts = (batch.column(i)[row] for i in range(5))
                texts = pa.ipc.open_stream(unpack(packed.as_py())).read_all().column(0)
                known = np.append(known.values.to_numpy() if known.is_valid else [], 0).astype(np.int64).view(np.uint64)
                known_counts = np.append(known_counts.values.to_numpy() if known_counts.is_valid else [], 0)
                order = np.argsort(known)
                yield _score_block(doc_ids.values, held_out.values, texts, known[order], known_counts[order].astype(np.int64))

    def _score_block(doc_ids, held_out, texts, known, known_counts) -> pa.RecordBatch:
        sums = np.zeros((4, len(texts)))
        for words in word_slices(texts):
            hashes, classes, text = tokens(words)
            at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            count = np.where(known[at] == hashes, known_counts[at], 0)
            rows, chosen = features(hashes, classes, text), np.empty(len(hashes))
            for i in range(0, len(hashes), STEP_TOKENS):
                logs = class_logs(weights, rows[:, i:i + STEP_TOKENS])
                chosen[i:i + STEP_TOKENS] = logs[np.arange(len(logs)), classes[i:i + STEP_TOKENS]]
            model = chosen / np.log(10) + _word_logs(count, classes, totals)
            base = np.log10((count + 1) / (n + different + 1))
            here = slice(words.first_row, words.first_row + words.texts)
            for i, values in enumerate((np.ones(len(hashes)), count > 0, base, model)):
                sums[i, here] = np.bincount(text, values, words.texts)
        return pa.RecordBatch.from_arrays(
            [doc_ids, held_out, *(pa.array(sums[i].astype(np.int64)) for i in (0, 1)),
             pa.array(np.full(len(texts), n)), pa.array(sums[2]), pa.array(sums[3])],
            ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return (blocks.select("block", "doc_ids", "held_out", "packed").join(found, "block", "left")
            .select("doc_ids", "held_out", "packed", "known", "counts").transform(map_texts, score, SCORES))


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's score; a seventh of the documents, by a checksum of the id, is held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return score_texts(documents(spark, folder).withColumn("held_out", held_out))
