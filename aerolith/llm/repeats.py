"""Removes long passages that occur earlier in the corpus, byte for byte.

1. Every window of WINDOW bytes is filed under its anchor, the ANCHOR-byte string with the smallest hash
   within it. Equal windows have equal anchors, so they meet under the same key. Consecutive
   windows with the same anchor travel as one stretch, by hash and position only.
2. A stretch that is equal to an earlier one is removed whole. Stretches that share an anchor but differ may
   still have windows in common; only their bytes are fetched.
3. These are indexed in batches by a run-length compressed Burrows-Wheeler transform, of which only the runs' sampled
   ends are kept. Streaming the texts past the samples gives the match of every position and its length. Of
   the positions that match for at least WINDOW bytes, all but the earliest are marked.
4. An anchor with more text than an index takes, as under a line that very many documents share, is
   resolved by hashes of its single windows: against a bounded set of earlier ones, and beyond that by
   Spark, which combines them without keeping them together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolith.llm.storage import documents, map_texts, packed_texts, stored
from aerolith.llm.texts import byte_sums, mix, range_hashes, text_slices

WINDOW = 100
ANCHOR = 24
PLACE_BITS = 20                     # of an anchor's place, below its hash
INDEX_SYMBOLS = (1 << 20) - 1       # so that two ranks and a place fit in 64 bits
SEEN_WINDOWS = 4_000_000            # of one anchor that a task remembers
STRETCHES = "anchor long, content long, doc_id long, start long, windows long"
FOUND = "doc_id long, start long, windows long, hash long"
RESULT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"


def window_anchors(data: np.ndarray) -> np.ndarray:
    """For each window of ``data`` its anchor's hash and, in the last PLACE_BITS, its place."""
    sums, inverses = byte_sums(data)
    hashes = mix((sums[ANCHOR:] - sums[:-ANCHOR]) * inverses[:len(data) - ANCHOR + 1])
    low = np.uint64((1 << PLACE_BITS) - 1)
    least = hashes & ~low | np.arange(len(hashes), dtype=np.uint64)
    wanted, width = WINDOW - ANCHOR + 1, 1
    while 2 * width <= wanted:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    rest = wanted - width
    return np.minimum(least[:-rest], least[rest:]) if rest else least


def stretches(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Text, start, number of windows, anchor and content hash of each stretch of a slice."""
    found = []
    step = (1 << PLACE_BITS) - 2 * WINDOW
    for begin in range(0, max(len(data) - WINDOW + 1, 0), step):
        anchors = window_anchors(data[begin:begin + step + WINDOW - 1])
        at = np.arange(begin, begin + len(anchors))
        text = np.searchsorted(offsets, at, "right") - 1
        new = np.append(True, (anchors[1:] != anchors[:-1]) | (text[1:] != text[:-1]))
        first = np.flatnonzero(new)
        ends = np.minimum(np.append(first[1:], len(at)) + begin, offsets[text[first] + 1] - WINDOW + 1)
        whole = ends > at[first]
        found.append((text[first][whole], at[first][whole], ends[whole], anchors[first][whole] >> np.uint64(PLACE_BITS)))
    if not found:
        return tuple(np.empty(0, np.int64) for _ in range(5))
    text, start, end, anchor = map(np.concatenate, zip(*found))
    content = range_hashes(data, start, end + WINDOW - 1)
    return text, start - offsets[text], end - start, anchor.astype(np.int64), content.view(np.int64)


def _find_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All stretches of each batch. Those that an earlier text of the batch has too are known to be copies.

    Adjoining copies make one row with a negative number of windows. It needs no comparison, so
    its anchor is only there to spread such rows.
    """
    for batch in batches:
        ids = batch.column(0).to_numpy()
        found = [np.empty((5, 0), np.int64)]
        for row, data, offsets in text_slices(batch.column(1)):
            text, start, windows, anchor, content = stretches(data, offsets)
            found.append(np.stack([anchor, content, ids[row + text], start, windows]))
        rows = np.concatenate(found, axis=1)
        order = np.lexsort((rows[3], rows[2], rows[1]))
        begins = np.flatnonzero(np.append(True, rows[1][order][1:] != rows[1][order][:-1]))[:len(order)]
        first = np.empty(len(order), np.int64)
        first[order] = np.repeat(order[begins], np.diff(np.append(begins, len(order))))
        copied = (rows[2:4] != rows[2:4, first]).any(axis=0)
        copies = rows[:, copied]
        if copies.shape[1]:
            apart = (copies[2, 1:] != copies[2, :-1]) | (copies[3, 1:] != copies[3, :-1] + copies[4, :-1])
            cuts = np.flatnonzero(np.append(True, apart))
            windows = -np.add.reduceat(copies[4], cuts)
            copies = copies[:, cuts]
            copies[0], copies[4] = copies[1] ^ copies[2], windows
        yield pa.RecordBatch.from_arrays([*map(pa.array, np.concatenate([rows[:, ~copied], copies], axis=1))],
                                         ["anchor", "content", "doc_id", "start", "windows"])


def _compared(rows: np.ndarray, kind: int) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*map(pa.array, rows[2:]), pa.array(np.full(rows.shape[1], kind)), pa.array(rows[0])],
                                      ["doc_id", "start", "windows", "hash", "anchor"])


def _compare_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of sorted stretches, those that repeat an earlier one, and those that share an anchor with a different one.

    The former get ``hash`` 0, the latter 1. The last new stretch of a batch waits for the next batch, which
    tells whether its anchor has others.
    """
    waiting = np.empty((5, 0), np.int64)
    shared = False      # whether the waiting stretch has a different one before it
    previous = None
    for batch in batches:
        rows = np.stack([c.to_numpy() for c in batch.columns])
        known = rows[:, rows[4] < 0]
        known[4] *= -1
        yield _compared(known, 0)
        rows = rows[:, rows[4] >= 0]
        if not rows.shape[1]:
            continue
        before = np.column_stack([rows[:, :1] - 1 if previous is None else previous, rows[:, :-1]])
        previous = rows[:, -1:]
        new = (rows[:2] != before[:2]).any(axis=0)
        copies = rows[:, ~new & (rows[2:] != before[2:]).any(axis=0)]    # a row given twice is no copy
        firsts = np.concatenate([waiting, rows[:, new]], axis=1)
        same = firsts[0, 1:] == firsts[0, :-1]
        differs = np.append(shared if waiting.size else False, same) | np.append(same, False)
        if firsts.shape[1]:
            waiting, shared = firsts[:, -1:], bool(differs[-1])
            firsts, differs = firsts[:, :-1], differs[:-1]
        yield _compared(copies, 0)
        yield _compared(firsts[:, differs], 1)
    if waiting.size and shared:
        yield _compared(waiting, 1)


class RunLengthIndex:
    """The runs of a Burrows-Wheeler transform, each with a sample taken at its end.

    A sample is the text position of the run's last symbol, the position that follows it in suffix order, and how many
    bytes the two have in common (at most WINDOW). Within a run, neighbours in suffix order stay neighbours one
    symbol to the left. So the samples alone tell the next match of every position, and its length.
    """

    def __init__(self, texts: list[bytes]):
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        data = np.frombuffer(b"\0".join(texts) + b"\0", np.uint8)
        self.size = len(data)
        self.closes = np.cumsum(lengths + 1) - 1
        symbols = data.astype(np.int64) + len(texts)    # each text closes with a symbol of its own
        symbols[self.closes] = np.arange(len(texts))
        rows = self._suffix_order(symbols)
        before = symbols[rows - 1]
        ends = np.append(before[1:] != before[:-1], True)
        self.places = np.sort((rows[ends] - 1) % self.size)
        row_of = np.empty(self.size, np.int64)
        row_of[rows] = np.arange(self.size)
        self.nexts = rows[np.minimum(row_of[self.places] + 1, self.size - 1)]
        self.common = self._common(data)

    @staticmethod
    def _suffix_order(symbols: np.ndarray) -> np.ndarray:
        size, width, place = len(symbols), 1, np.arange(len(symbols))
        rank = np.unique(symbols, return_inverse=True)[1]
        while True:
            next_rank = np.zeros(size, np.int64)
            next_rank[:size - width] = rank[width:] + 1
            keys = np.sort(rank << 41 | next_rank << 20 | place)
            rows, keys = keys & ((1 << 20) - 1), keys >> 20
            rank = np.empty(size, np.int64)
            rank[rows] = np.cumsum(np.append(0, keys[1:] != keys[:-1]))
            width *= 2
            if rank[rows[-1]] == size - 1:
                return rows

    def _common(self, data: np.ndarray) -> np.ndarray:
        """How many bytes each sample has in common with the next position, up to WINDOW or the end of a text."""
        sums, inverses = byte_sums(data)
        here, there = self.places, self.nexts
        room = np.minimum(*(self.closes[np.searchsorted(self.closes, at)] - at for at in (here, there)))
        room, common = np.minimum(room, WINDOW), np.zeros(len(here), np.int64)
        for step in 1 << np.arange(WINDOW.bit_length())[::-1]:
            longer = np.minimum(common + step, room)
            same = (sums[here + longer] - sums[here]) * inverses[here] == (sums[there + longer] - sums[there]) * inverses[there]
            common = np.where(same, longer, common)
        return common

    def matching_statistics(self) -> tuple[np.ndarray, np.ndarray]:
        """For every text position the next one in suffix order, and the length of their match.

        Lengths of WINDOW and more may be given too short, but never below WINDOW.
        """
        sample = np.repeat(np.arange(len(self.places)), np.diff(np.append(-1, self.places)))
        back = self.places[sample] - np.arange(self.size)
        return self.nexts[sample] - back, self.common[sample] + back


def repeated_windows(texts: list[bytes]) -> list[np.ndarray]:
    """For each text, at which positions a window starts that also starts earlier in these texts."""
    index = RunLengthIndex(texts)
    source, length = index.matching_statistics()
    link = np.where(length >= WINDOW, source, np.arange(index.size))
    while (further := link[link]).tobytes() != link.tobytes():     # equal windows are linked in a row; go to its end
        link = further
    again = np.ones(index.size, bool)
    again[np.unique(link, return_index=True)[1]] = False
    begins = np.append(0, index.closes[:-1] + 1)
    return [again[b:e - WINDOW + 1] for b, e in zip(begins.tolist(), index.closes.tolist())]


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the stretches listed with each document."""
    unpack = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        rows = []
        for doc_id, packed, parts in zip(*(batch.column(i).to_pylist() for i in range(3))):
            data = unpack(packed)
            rows += [(p["anchor"], doc_id, p["start"], data[p["start"]:p["start"] + p["windows"] + WINDOW - 1]) for p in parts]
        columns = list(zip(*rows)) or [()] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 3 + [pa.binary()])],
                                         ["anchor", "doc_id", "start", "bytes"])


def _spans(rows: list[tuple], marks: list[np.ndarray]) -> Iterator[tuple]:
    """Runs of marked windows, by document and position."""
    for (_, doc_id, start, _), again in zip(rows, marks):
        edges = np.flatnonzero(np.diff(np.concatenate([[False], again, [False]]).astype(np.int8)))
        for begin, end in edges.reshape(-1, 2).tolist():
            yield doc_id, start + begin, end - begin, None


class CrowdedAnchor:
    """The windows under one anchor that has too much text for an index, taken in order."""

    def __init__(self):
        self.seen = np.empty(0, np.uint64)

    def add(self, rows: list[tuple]) -> Iterator[tuple]:
        """Windows that started earlier, and once too many are remembered, new ones with their hashes."""
        hashes, bounds = [], [0]
        for _, _, _, data in rows:
            at = np.arange(len(data) - WINDOW + 1)
            hashes.append(range_hashes(np.frombuffer(data, np.uint8), at, at + WINDOW))
            bounds.append(bounds[-1] + len(at))
        hashes = np.concatenate(hashes)
        again = np.ones(len(hashes), bool)
        different, first = np.unique(hashes, return_index=True)
        again[first] = np.isin(different, self.seen, assume_unique=True)
        yield from _spans(rows, [again[b:e] for b, e in zip(bounds, bounds[1:])])
        if len(self.seen) < SEEN_WINDOWS:
            self.seen = np.union1d(self.seen, different)
            return
        for at in np.flatnonzero(~again).tolist():
            row = np.searchsorted(bounds, at, "right") - 1
            yield rows[row][1], rows[row][2] + at - bounds[row], 1, int(hashes[at].view(np.int64))


def _found(rows: Iterator[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * 4
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "start", "windows", "hash"])


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Find repeated windows in stretches sorted by anchor and position, as many anchors at a time as an index takes.

    These windows have a NULL ``hash``. Windows with a hash are new to their task, but may repeat one another.
    """
    ready, group = [], []               # rows of complete anchors, and of the present one
    ready_size = group_size = 0
    anchor, crowd = None, None

    def indexed(rows: list[tuple]) -> pa.RecordBatch:
        return _found(_spans(rows, repeated_windows([r[3] for r in rows])) if rows else ())

    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if row[0] != anchor:
                if crowd:
                    yield _found(crowd.add(group) if group else ())
                else:
                    ready, ready_size = ready + group, ready_size + group_size
                group, group_size, anchor, crowd = [], 0, row[0], None
            elif group and row[:3] == group[-1][:3]:
                continue                # a document given twice
            length = len(row[3]) + 1
            if crowd is None and group_size + length > INDEX_SYMBOLS:
                crowd = CrowdedAnchor()
            if crowd and group_size + length > INDEX_SYMBOLS // 4:
                yield _found(crowd.add(group) if group else ())
                group, group_size = [], 0
            elif not crowd and ready_size + group_size + length > INDEX_SYMBOLS:
                yield indexed(ready)
                ready, ready_size = [], 0
            group.append(row)
            group_size += length
    if crowd:
        yield _found(crowd.add(group) if group else ())
    else:
        ready += group
    yield indexed(ready)


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    unpack = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        rows = []
        for doc_id, packed, parts in zip(*(batch.column(i).to_pylist() for i in range(3))):
            data = np.frombuffer(unpack(packed), np.uint8)
            steps = np.zeros(len(data) + 1, np.int32)
            if parts:
                starts = np.array([p["start"] for p in parts])
                np.add.at(steps, starts, 1)
                np.add.at(steps, starts + [p["windows"] + WINDOW - 1 for p in parts], -1)
            gone = np.cumsum(steps[:-1]) > 0
            spans = int((gone & ~np.append(False, gone[:-1])).sum())
            rows.append((doc_id, len(data), int(gone.sum()), spans, hashlib.sha256(data[~gone].tobytes()).hexdigest()))
        types = [pa.int64()] * 4 + [pa.string()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [()] * 5, types)],
                                         ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def repeated_stretches(docs: DataFrame) -> DataFrame:
    """Where windows start that also start earlier: doc_id, start, and number of consecutive ``windows``."""
    named = docs.where("doc_id is not null")
    sorted_rows = (named.transform(map_texts, _find_stretches, STRETCHES).repartition("anchor")
                   .sortWithinPartitions("anchor", "content", "doc_id", "start"))
    compared = stored(sorted_rows.transform(map_texts, _compare_stretches, FOUND + ", anchor long"), "stretches")
    unclear = (compared.where("hash = 1").groupBy("doc_id")
               .agg(F.collect_list(F.struct("anchor", "start", "windows")).alias("parts")))
    pieces = (packed_texts(named).join(unclear, "doc_id").select("doc_id", "packed", "parts")
              .transform(map_texts, _cut_out, "anchor long, doc_id long, start long, bytes binary"))
    searched = stored(pieces.repartition("anchor").sortWithinPartitions("anchor", "doc_id", "start")
                      .transform(map_texts, _search, FOUND), "repeated-windows")
    single = searched.where("hash is not null")
    earliest = single.groupBy("hash").agg(F.min(F.struct("doc_id", "start")).alias("first"), F.count("*").alias("n"))
    later = (single.join(earliest.where("n > 1").select("hash", "first"), "hash")
             .where(F.struct("doc_id", "start") != F.col("first")))
    columns = ["doc_id", "start", "windows"]
    return (compared.where("hash = 0").select(columns).unionAll(searched.where("hash is null").select(columns))
            .unionAll(later.select(columns)))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Remove every byte within a WINDOW-byte string that starts earlier too, in a smaller doc_id or further up.

    Reads ``doc_id`` (unique) and ``text`` as UTF-8; other columns are ignored. Strings are judged on the input, and
    none spans two documents. Returns one row per document with the columns of RESULT. A NULL text is empty. A
    document without a doc_id has no place in the order: it stays whole and marks nothing. Rows that repeat a
    document, id and text, are treated as one.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    parts = repeated_stretches(docs).groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows")).alias("parts"))
    return (packed_texts(docs).join(parts, "doc_id", "left").select("doc_id", "packed", "parts")
            .transform(map_texts, _remove, RESULT))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once long repeated passages are removed."""
    return remove_repeats(documents(spark, folder))
