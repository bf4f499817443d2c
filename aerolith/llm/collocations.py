"""Collocations: phrases whose words occur together far more often than apart.

Phrases are counted by fingerprint, so no phrase is written out unless it is frequent. Texts become runs of
words with one space between them. Prefix sums of two Rabin-Karp polynomials then give the hash of every run of words
with a subtraction and a product. The first polynomial names the phrase. The second one is carried as its
smallest and largest value: where they differ, two phrases share a name, and such phrases are counted again by their text.
Each count also points to a document with the phrase, from which the phrase of a frequent one is read.

A phrase of three or more words is only counted if all its words but the last, and all but the first, form frequent phrases.
A bitmap of fixed size tells which do. In a very large corpus it says yes more often, which costs time, not results.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolith.llm.storage import documents, map_texts, stored
from aerolith.llm.texts import mix, range_hashes, text_slices

LEAST = 10              # occurrences of a frequent phrase
MAX_WORDS = 3
COVERED = 50            # percent of its occurrences within one longer phrase, from which on a phrase is dropped
FIRST = 2000            # phrases returned for each language
MARKS = 27              # the bitmap of frequent phrases has 2^MARKS bits
SHARES = 256            # in which the best phrases of a language are searched first
PRIME, BASE = 2**31 - 1, 48_271
COUNTS = "words int, name long, n long, document long, low long, high long"

_KIND = np.zeros(256, np.uint8)     # 1: between words, 2: between pieces of a text
_KIND[[0x20, 0x09]] = 1
_KIND[[*b".,;:!?", *range(0x0A, 0x0E)]] = 2
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def _powers(base: int, size: int) -> np.ndarray:
    found = np.ones(1, np.int64)
    while len(found) < size:
        found = np.concatenate([found, found * pow(base, len(found), PRIME) % PRIME])
    return found


class Phrases:
    """The words of some texts, and the hashes of all runs of them within a piece of text."""

    forward, backward = _powers(BASE, 1), _powers(BASE, 1)     # of BASE and its inverse, as many as were needed

    def __init__(self, data: np.ndarray, offsets: np.ndarray, languages: np.ndarray, bits: int = 64):
        """``languages`` has a hash for each text; ``bits`` is the length of names."""
        inside = np.zeros(len(data) + 1, bool)
        kind = _KIND[data]
        inside[:-1] = kind == 0
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        borders = offsets[1:-1]
        first[borders] = inside[borders]                        # a text's end also ends its last word
        borders = borders[borders > 0]
        last[borders - 1] = inside[borders - 1]
        starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        lengths = ends - starts
        self.text = np.searchsorted(offsets, starts, "right") - 1
        self.piece = np.cumsum(kind == 2)[starts] + self.text if len(starts) else starts
        self.starts = np.cumsum(lengths + 1) - lengths - 1      # in the text with single spaces
        self.ends = self.starts + lengths
        self.data = np.full(int(self.ends[-1]) + 1 if len(starts) else 0, 0x20, np.uint8)
        letters = _LOWER[data[inside[:-1]]]
        self.data[np.arange(len(letters)) + np.repeat(np.arange(len(starts)), lengths)] = letters
        self.languages, self.bits = languages, np.uint64(64 - bits)

        if len(Phrases.forward) <= len(self.data):
            Phrases.forward = _powers(BASE, len(self.data) + 1)
            Phrases.backward = _powers(pow(BASE, -1, PRIME), len(self.data) + 1)
        self.sums = np.concatenate([[0], np.cumsum((self.data + np.int64(1)) * self.forward[:len(self.data)])])

    def runs(self, words: int) -> np.ndarray:
        """First words of all runs of ``words`` words within a piece."""
        count = max(len(self.piece) - words + 1, 0)
        return np.flatnonzero(self.piece[:count] == self.piece[words - 1:])

    def names(self, first: np.ndarray, words: int) -> np.ndarray:
        """The hash that stands for a phrase of a language."""
        hashes = range_hashes(self.data, self.starts[first], self.ends[first + words - 1])
        return (mix(hashes ^ self.languages[self.text[first]]) >> self.bits).view(np.int64)

    def checks(self, first: np.ndarray, words: int) -> np.ndarray:
        """A second hash, independent of the first."""
        start, end = self.starts[first], self.ends[first + words - 1]
        hashes = (self.sums[end] - self.sums[start]) % PRIME * self.backward[start]
        return (hashes + (self.languages % np.uint64(PRIME)).astype(np.int64)[self.text[first]]) % PRIME

    def spelled(self, first: int, words: int) -> str:
        return self.data[self.starts[first]:self.ends[first + words - 1]].tobytes().decode("utf-8", "replace")


@dataclass
class Marks:
    """A bitmap of names. All marked names are found, and a few others."""

    packed: bytes

    @cached_property
    def bits(self) -> np.ndarray:
        return np.frombuffer(zstandard.ZstdDecompressor().decompress(self.packed), np.uint64)

    def has(self, names: np.ndarray) -> np.ndarray:
        at = names.view(np.uint64) & np.uint64(2**MARKS - 1)
        return (self.bits[(at >> np.uint64(6)).astype(np.int64)] >> (at & np.uint64(63))) & np.uint64(1) == 1

    @classmethod
    def of(cls, names: DataFrame) -> Marks:
        at = F.col("name").bitwiseAND(2**MARKS - 1)
        bit = F.expr("shiftleft(1L, cast(name & 63 as int))")
        found = names.groupBy(F.shiftright(at, 6).alias("at")).agg(F.bit_or(bit).alias("bits")).toArrow()   # 2^(MARKS - 6) rows at most
        bits = np.zeros(2**(MARKS - 6), np.int64)
        bits[found.column(0).to_numpy()] = found.column(1).to_numpy()
        return cls(zstandard.ZstdCompressor(level=1).compress(bits.tobytes()))


def _phrases(texts: pa.Array, languages: pa.Array, bits: int) -> Iterator[tuple[int, Phrases]]:
    hashes = {name: int.from_bytes(hashlib.blake2b(name.encode(), digest_size=8).digest()) for name in languages.unique().to_pylist()}
    codes = np.array([hashes[name] for name in languages.to_pylist()], np.uint64)
    for row, data, offsets in text_slices(texts):
        yield row, Phrases(data, offsets, codes[row:row + len(offsets) - 1], bits)


def _count(sizes: range, marks, bits: int):
    """Count phrases of ``sizes`` words; size 0 stands for the number of a language's words."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy()
            for row, phrases in _phrases(batch.column(2), batch.column(1), bits):
                for words in sizes:
                    first = phrases.runs(words or 1)
                    if marks is not None:
                        common = marks.value.has(phrases.names(phrases.runs(words - 1), words - 1))
                        known = np.zeros(len(phrases.piece) + 1, bool)
                        known[phrases.runs(words - 1)] = common
                        first = first[known[first] & known[first + 1]]
                    if not len(first):
                        continue
                    if words:
                        names, checks = phrases.names(first, words), phrases.checks(first, words)
                    else:
                        names, checks = phrases.languages[phrases.text[first]].view(np.int64), np.zeros(len(first), np.int64)
                    order = np.argsort(names, kind="stable")
                    names, checks = names[order], checks[order]
                    cuts = np.flatnonzero(np.append(True, names[1:] != names[:-1]))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(cuts), words, np.int32)), pa.array(names[cuts]),
                         pa.array(np.diff(np.append(cuts, len(names)))), pa.array(keys[row + phrases.text[first[order[cuts]]]]),
                         pa.array(np.minimum.reduceat(checks, cuts)), pa.array(np.maximum.reduceat(checks, cuts))],
                        ["words", "name", "n", "document", "low", "high"])

    return count


def _read_phrases(bits: int):
    """Write out the phrases that are looked for in each text."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages, wanted = batch.column(0).to_pylist(), batch.column(2)
            rows = []
            for row, phrases in _phrases(batch.column(1), batch.column(0), bits):
                bounds = np.searchsorted(phrases.text, np.arange(phrases.text[-1] + 2)) if len(phrases.text) else [0]
                for text in range(len(bounds) - 1):
                    looked_for = wanted[row + text].values.flatten()
                    sizes, names, checks, counts = (a.to_numpy() for a in looked_for)
                    for words in np.unique(sizes).tolist():
                        mine = sizes == words
                        missing = dict(zip(zip(names[mine].tolist(), checks[mine].tolist()), counts[mine].tolist()))
                        first = np.arange(bounds[text], max(bounds[text + 1] - max(words, 1) + 1, bounds[text]))
                        if words:
                            first = first[phrases.piece[first] == phrases.piece[first + words - 1]]
                            here = phrases.names(first, words)
                        else:
                            here = phrases.languages[phrases.text[first]].view(np.int64)
                        at = np.flatnonzero(np.isin(here, names[mine]))
                        check = phrases.checks(first[at], words) if words else np.zeros(len(at), np.int64)
                        for key, start in zip(zip(here[at].tolist(), check.tolist()), first[at].tolist()):
                            if n := missing.pop(key, None):
                                rows.append((languages[row + text], words, phrases.spelled(start, words) if words else "", n))
            columns = list(zip(*rows)) or [()] * 4
            yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.string()), pa.array(columns[1], pa.int32()),
                                              pa.array(columns[2], pa.string()), pa.array(columns[3], pa.int64())],
                                             ["lang", "words", "phrase", "n"])

    return read


def _spell_marked(sizes: range, marks, bits: int):
    """Count phrases with marked names by their text."""
    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages, counts = batch.column(1).to_pylist(), {}
            for row, phrases in _phrases(batch.column(2), batch.column(1), bits):
                for words in sizes:
                    first = phrases.runs(words)
                    names = phrases.names(first, words)
                    found = np.flatnonzero(marks.value.has(names))
                    for at, name in zip(first[found].tolist(), names[found].tolist()):
                        key = languages[row + phrases.text[at]], words, name, phrases.spelled(at, words)
                        counts[key] = counts.get(key, 0) + 1
            columns = list(zip(*counts)) or [()] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], pa.string()), pa.array(columns[1], pa.int32()), pa.array(columns[2], pa.int64()),
                 pa.array(columns[3], pa.string()), pa.array(list(counts.values()), pa.int64())],
                ["lang", "words", "name", "phrase", "n"])

    return spell


def frequent_phrases(docs: DataFrame, least: int = LEAST, max_words: int = MAX_WORDS, bits: int = 64) -> DataFrame:
    """lang, words, phrase and n of all phrases of 1 to ``max_words`` words that occur ``least`` times in a language.

    A row with 0 words and an empty phrase has the number of all words of the language.
    """
    context = docs.sparkSession.sparkContext
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text")).alias("document"),
                        F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))

    def counted(sizes: range, marks=None) -> DataFrame:
        found = (texts.transform(map_texts, _count(sizes, marks, bits), COUNTS).groupBy("words", "name")
                 .agg(F.sum("n").alias("n"), F.min("document").alias("document"), F.min("low").alias("low"), F.max("high").alias("high")))
        return stored(found.where(F.col("n") >= least), "frequent-phrases")

    frequent = last = counted(range(0, min(max_words, 2) + 1))
    for words in range(3, max_words + 1):
        marks = context.broadcast(Marks.of(last.where(F.col("words") == words - 1)))
        last = counted(range(words, words + 1), marks)
        frequent = frequent.unionAll(last)

    clear = F.col("low") == F.col("high")
    looked_for = (frequent.where(clear).groupBy(F.col("document").alias("found_in"))
                  .agg(F.collect_list(F.struct("words", "name", "low", "n")).alias("wanted")))     # no more than a document's phrases
    spelled = (texts.join(looked_for, F.col("document") == F.col("found_in")).select("lang", "text", "wanted")
               .transform(map_texts, _read_phrases(bits), "lang string, words int, phrase string, n long").distinct())
    shared = frequent.where(~clear).select("words", "name")
    if not shared.isEmpty():
        marks = context.broadcast(Marks.of(shared))
        again = (texts.transform(map_texts, _spell_marked(range(1, max_words + 1), marks, bits),
                                 "lang string, words int, name long, phrase string, n long")
                 .join(shared, ["words", "name"], "left_semi").groupBy("lang", "words", "phrase").agg(F.sum("n").alias("n")))
        spelled = spelled.unionByName(again.where(F.col("n") >= least))
    return stored(spelled, "spelled-phrases")


def _part(start: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice(F.split("phrase", " "), start, length), " ")


def collocations(docs: DataFrame, least: int = LEAST, max_words: int = MAX_WORDS, covered: int = COVERED,
                 first: int = FIRST, bits: int = 64) -> DataFrame:
    """The ``first`` best phrases of 2 to ``max_words`` words of each language.

    Reads ``doc_id``, ``lang`` and ``text``; other columns are ignored. A phrase lies within a piece of text without
    ``.,;:!?`` or line breaks, and A to Z count as a to z. It occurs ``a`` times. Cut in two, its parts occur ``l`` and ``r`` times, and
    its score is the whole part of 1,000,000 * a * a / (l * r) at the cut where this is least. Phrases with ``covered`` percent
    of their occurrences within one longer frequent phrase are left out. Returns lang, rank, phrase, a, l, r, n (words of
    the language) and score; of equal scores the more frequent phrase comes first, then the smaller in byte order.

    A NULL lang counts as ``und`` and a NULL text as empty. Repeated rows count as often as they occur.
    Empty tables and languages without frequent phrases give no rows.
    """
    frequent = frequent_phrases(docs, least, max_words, bits)
    candidates = frequent.where("words >= 2").withColumnRenamed("n", "a")
    counts = frequent.where("words >= 1")

    cut = F.col("cut")
    cuts = (candidates.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
            .withColumns({"left": _part(F.lit(1), cut), "right": _part(cut + 1, F.col("words") - cut)}))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    exact = "cast(a as decimal(19)) * a * 1000000 div (cast(l as decimal(19)) * r)"
    scored = (cuts.withColumn("score", F.expr(exact)).groupBy("lang", "phrase", "a")
              .agg(F.min(F.struct("score", "cut", "l", "r")).alias("least")).select("lang", "phrase", "a", "least.*"))

    inner = candidates.where("words > 2").select(
        "lang", "a", "phrase", F.explode(F.expr(
            "flatten(transform(sequence(2, words - 1), size -> transform(sequence(1, words - size + 1), at -> struct(at, size))))"))
        .alias("inner"))
    within = (inner.select("lang", "a", _part(F.col("inner.at"), F.col("inner.size")).alias("phrase"))
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    alone = (scored.join(within, ["lang", "phrase"], "left")
             .where(F.coalesce(100 * F.col("longer") < covered * F.col("a"), F.lit(True))))

    order = [F.desc("score"), F.desc("a"), "phrase"]
    share = F.pmod(F.xxhash64("phrase"), F.lit(SHARES))
    for keys in (["lang", share], ["lang"]):    # the second time, a language has at most SHARES * first phrases
        alone = alone.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= first)
    totals = frequent.where("words = 0").select("lang", "n")
    return alone.join(totals, "lang").select(
        "lang", "rank", "phrase", *(F.col(c).cast("long") for c in ("a", "l", "r", "n", "score")))


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The collocations of each language of the documents."""
    return collocations(documents(spark, folder))
