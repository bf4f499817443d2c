"""Packing of tokenised documents into training sequences of a fixed capacity.

Documents are tokenised once, then placed by best-fit decreasing: the longest piece first,
each into the fullest open sequence that still has room. Pieces are dealt at random into
groups of about ``GROUP_PIECES``, so each group sees the same mix of lengths and leaves at most
a few sequences partly filled, and no task grows with the corpus.
"""

from __future__ import annotations

import math
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolith.llm.storage import documents, map_texts, stored
from aerolith.llm.texts import Words, word_slices

CAPACITY = 4096
END_ID = 1
GROUP_PIECES = 50_000
TOKENIZER_FILE = "word_bpe_49k.json"
KNOWN_WORDS = 1_000_000  # words a Python worker remembers before it starts anew
KNOWN_PARTS = 100_000
SLOT_BITS = 22           # of a word's hash; of words with equal ones, the last is remembered


class WordTokenizer:
    """Token ids of whole texts by a tokenizer that never joins characters across white space.

    Such a text's ids are the ids of its words in order, so each different word is tokenised
    once and looked up afterwards. Texts that hold the start of a special token (``<|``) are
    tokenised whole.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self._forget()

    def _forget(self) -> None:
        self.known = 0
        self.parts: dict[str, list[int]] = {}           # part of a word -> ids
        self.ids = np.empty(1 << 20, np.uint32)
        self.begins = np.zeros(1 << 16, np.int64)       # of each entry in ids, and the end
        self.slot_hash = np.zeros(1 << SLOT_BITS, np.uint64)
        self.slot_entry = np.zeros(1 << SLOT_BITS, np.int32)

    def _ids(self, words: list[str]) -> tuple[list[int], list[int]]:
        """The ids of new words, and the number of ids of each word."""
        normalize, split, tokenize = (self.tokenizer.normalizer.normalize_str, self.tokenizer.pre_tokenizer.pre_tokenize_str,
                                      self.tokenizer.model.tokenize)
        words = [w if w.isascii() and w.isprintable() else normalize(w) for w in words]
        edges = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
        if len(self.parts) > KNOWN_PARTS:
            self.parts.clear()
        ids, parts, ends, lengths = [], self.parts, [], []
        for part, (_, end) in split(" ".join(words)):
            found = parts.get(part)
            if found is None:
                found = parts[part] = [t.id for t in tokenize(part)]
            ids += found
            ends.append(end)
            lengths.append(len(found))
        word_of_part = np.searchsorted(edges, np.array(ends, np.int64), "left")
        return ids, np.bincount(word_of_part, lengths, len(words)).astype(np.int64)

    def _learn(self, words: list[str]) -> None:
        for at in range(0, len(words), 1000):
            ids, lengths = self._ids(words[at:at + 1000])
            entry = self.known
            first = int(self.begins[entry])
            while first + len(ids) > len(self.ids):
                self.ids = np.concatenate([self.ids, np.empty_like(self.ids)])
            while entry + len(lengths) >= len(self.begins):
                self.begins = np.concatenate([self.begins, np.empty_like(self.begins)])
            self.ids[first:first + len(ids)] = ids
            self.begins[entry + 1:entry + 1 + len(lengths)] = first + np.cumsum(lengths)
            self.known += len(lengths)

    def _entries(self, words: Words) -> np.ndarray:
        slots = (words.hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
        entries = self.slot_entry[slots].astype(np.int64)
        missed = np.flatnonzero(self.slot_hash[slots] != words.hashes)
        if len(missed):
            different, example, where = np.unique(words.hashes[missed], return_index=True, return_inverse=True)
            raw, at, found = words.data.tobytes(), missed[example], self.known + np.arange(len(different))
            self._learn([raw[s:e].decode() for s, e in zip(words.starts[at].tolist(), words.ends[at].tolist())])
            entries[missed] = found[where]
            slots = (different >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
            self.slot_hash[slots], self.slot_entry[slots] = different, found
        return entries

    def encode(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts of a slice, one after the other, and the number of ids of each text."""
        if self.known > KNOWN_WORDS:
            self._forget()
        entries = self._entries(words)
        begins = self.begins[entries]
        lengths = self.begins[entries + 1] - begins
        ends = np.append(0, np.cumsum(lengths))
        ids = self.ids[np.arange(ends[-1]) + np.repeat(begins - ends[:-1], lengths)]
        return ids, np.diff(ends[words.bounds])

    def encode_column(self, column: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text of a string column."""
        for words in word_slices(column):
            ids, lengths = self.encode(words)
            special = words.data.tobytes().find(b"<|") >= 0
            for row, (end, length) in enumerate(zip(np.cumsum(lengths).tolist(), lengths.tolist())):
                if special and "<|" in (text := column[words.first_row + row].as_py() or ""):
                    yield np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
                else:
                    yield ids[end - length:end]


_tokenizers: dict[str, WordTokenizer] = {}


def _tokenizer(definition: str) -> WordTokenizer:
    """One tokenizer per Python worker, which Spark keeps for many tasks."""
    if definition not in _tokenizers:
        _tokenizers.clear()
        _tokenizers[definition] = WordTokenizer(definition)
    return _tokenizers[definition]


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, end_id: int = END_ID,
                 with_ids: bool = False) -> DataFrame:
    """Tokenise documents, end each with ``end_id`` and cut those longer than ``capacity``.

    Returns doc_id, piece, start, length, ids_crc32 (of the ids as little-endian 32-bit
    integers) and, if asked for, the ids themselves. A NULL or empty text has only ``end_id``.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(definition)
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch.column(0).to_pylist(), tokenizer.encode_column(batch.column(1))):
                ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                for piece, start in enumerate(range(0, len(ids), capacity)):
                    part = ids[start:start + capacity]
                    rows.append((doc_id, piece, start, len(part), zlib.crc32(part), part if with_ids else None))
            columns = list(zip(*rows)) or [()] * 6
            arrays = [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), *[pa.int64()] * 3))]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            if with_ids:
                arrays.append(pa.array(columns[5], pa.list_(pa.int64())))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(arrays, names)

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<long>" * with_ids
    return docs.select(F.col("doc_id").cast("long"), "text").transform(map_texts, cut, schema)


class OpenSequences:
    """Open sequences by remaining capacity, under a segment tree that finds the tightest fit."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.tree = [0] * (2 * self.leaves)     # open sequences below each node
        self.at = [[] for _ in range(capacity + 1)]

    def add(self, room: int, sequence: int) -> None:
        self.at[room].append(sequence)
        self._count(room, 1)

    def _count(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.tree[node] += change
            node >>= 1

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove the open sequence with the least room of at least ``length``."""
        node, tree = length + self.leaves, self.tree
        while not tree[node]:
            while node & 1:                     # a right child: what follows lies beyond its parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if tree[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._count(room, -1)
        return room, self.at[room].pop()


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, by best-fit decreasing."""
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    opened, count = OpenSequences(capacity), 0
    for piece in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[piece])
        found = opened.take(length)
        if found is None:
            found, count = (capacity, count), count + 1
        room, sequence[piece] = found
        offset[piece] = capacity - room
        if room > length:
            opened.add(room - length, int(sequence[piece]))
    return sequence, offset


def place_pieces(pieces: DataFrame, capacity: int = CAPACITY, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of 1 to ``capacity`` tokens; other columns pass through."""
    pieces = stored(pieces, "token-pieces")
    groups = max(1, math.ceil(pieces.count() / group_pieces))

    def place(group: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop(columns="_group").sort_values(["doc_id", "piece"], kind="stable")
        sequence, offset = best_fit(rows["length"].to_numpy(), capacity)
        return rows.assign(sequence_id=sequence + (int(group[0]) << 40), offset=offset)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    grouped = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
    return grouped.groupBy("_group").applyInPandas(place, f"{schema}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """Tokenise documents and place them into as few sequences of ``capacity`` tokens as best-fit finds.

    Reads ``doc_id`` and ``text``; other columns are ignored. Rows that repeat a document are
    packed each. An empty table gives an empty result.
    """
    return place_pieces(token_pieces(docs, tokenizer_path, capacity, with_ids=with_ids), capacity)


def sequences(packed: DataFrame) -> DataFrame:
    """The token ids of each sequence, from pieces packed with their ids."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p["ids"])).alias("ids"))


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in training sequences of 4096 tokens."""
    return pack_documents(documents(spark, folder), default_tokenizer())
