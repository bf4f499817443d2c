"""Near-duplicate documents by an LSH forest over word shingles.

A document is the set of its distinct runs of five words. Documents with equal sets are merged
first. The rest are sorted in several orders, each by its own sequence of minimum hashes, and
a document's neighbours in an order are those with the longest common prefix of such hashes.
Sparse regions are thereby compared at a shallow depth and crowded ones at a greater depth, with a
number of comparisons that grows with the documents and not with a group's square.

A first pass over short prefixes finds the documents that have any neighbour. Only their texts are
sorted, so a task can check its candidates on the full sets and return nothing but links.

A region may hold more documents than a neighbourhood spans. Where such a region still has
several components after that, its documents are joined by their rarest shingles, which finds every link between
them. So no link is lost between documents that share a short prefix in any order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolith.llm.components import smallest_reachable
from aerolith.llm.storage import documents, map_texts, packed_texts, stored
from aerolith.llm.texts import Words, mix, windows, word_slices

SHINGLE_WORDS = 5
MIN_PERCENT = 85
ORDERS = 16         # in which documents without neighbours are told from the others, and crowded regions are found
COMPARED = 8        # of these, in which neighbours are compared
DEPTH = 12          # hashes by which an order sorts
SHARED = 3          # hashes that neighbours share in at least one order
REACH = 128         # neighbours compared on either side, by longest common prefix
KINDS = 1 << 20     # of shingles, counted together to tell rare ones from frequent ones
SETS = "doc_id long, n_shingles long, set_digest binary, prefixes binary"


def shingle_sets(words: Words) -> Iterator[np.ndarray]:
    """The sorted hashes of each text's distinct shingles; a shorter text is one shingle."""
    hashes, first = windows(words, SHINGLE_WORDS)
    edges = np.searchsorted(first, words.bounds).tolist()
    for begin, end, low, high in zip(edges, edges[1:], words.bounds.tolist(), words.bounds[1:].tolist()):
        if end > begin:
            yield np.unique(hashes[begin:end])
        elif high > low:
            yield mix(np.array([int(h) * (i + 3) % 2**64 for i, h in enumerate(words.hashes[low:high].tolist())],
                               np.uint64).sum(keepdims=True))
        else:
            yield np.empty(0, np.uint64)


@lru_cache(1)
def _multipliers() -> tuple[np.ndarray, np.ndarray]:
    generator = np.random.default_rng(5)
    factors, shifts = generator.integers(1, 2**31, (2, ORDERS * DEPTH), dtype=np.uint32)
    return factors * np.uint32(2) + np.uint32(1), shifts


def min_hashes(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a set, as 16 bits each."""
    factors, shifts = _multipliers()
    least = np.full(len(factors), 2**32 - 1, np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(short), 512):
        least = np.minimum(least, (short[at:at + 512, None] * factors + shifts).min(axis=0))
    return mix(least.astype(np.uint64)).astype(">u2")


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [
            (len(s), hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None,
             min_hashes(s).tobytes() if len(s) else None)
            for words in word_slices(batch.column(1)) for s in shingle_sets(words)
        ]
        sizes, digests, prefixes = list(zip(*rows)) or [()] * 3
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                                          pa.array(prefixes, pa.binary())],
                                         ["doc_id", "n_shingles", "set_digest", "prefixes"])


def _in_order(sets: DataFrame, orders: int, hashes: int) -> DataFrame:
    """The rows of ``sets`` once for each order, sorted by ``key``: the order's number and first ``hashes`` hashes.

    A task may begin at any row, also within a crowded region, so no region is bound to one task. Two
    neighbours parted by such a border meet in the other orders.
    """
    number = F.explode(F.sequence(F.lit(0), F.lit(orders - 1))).alias("number")
    prefix = F.substring("prefixes", F.col("number") * (2 * DEPTH) + 1, F.lit(2 * hashes))
    keyed = sets.select("*", number).withColumn("key", F.concat(F.hex("number"), F.lit(":"), F.hex(prefix))).drop("number")
    return keyed.repartitionByRange("key", "doc_id").sortWithinPartitions("key", "doc_id")


def _with_neighbour(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The ids of rows whose key equals that of the row before or after."""
    last_id, last_key = None, None
    for batch in batches:
        ids, keys = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        found = []
        for doc_id, key in zip(ids, keys):
            if key == last_key:
                found += (last_id, doc_id)
            last_id, last_key = doc_id, key
        yield pa.RecordBatch.from_arrays([pa.array(list(dict.fromkeys(found)), pa.int64())], ["doc_id"])


class _Comparison:
    """Compares rows (id, packed text, shingles once needed) and remembers which are linked already."""

    def __init__(self, min_percent: int):
        self.min_percent = min_percent
        share, hashes = min_percent / 100, ORDERS * DEPTH
        # five standard deviations below the wanted share of equal hashes
        self.least_equal = hashes * share - 5 * (hashes * share * (1 - share)) ** 0.5
        self.unpack = zstandard.ZstdDecompressor().decompress
        self.leader: dict[int, int] = {}

    def _find(self, doc_id: int) -> int:
        while (up := self.leader.setdefault(doc_id, doc_id)) != doc_id:
            self.leader[doc_id] = self.leader[up]
            doc_id = up
        return doc_id

    def _shingles(self, row: list) -> np.ndarray:
        if row[2] is None:
            text = pa.array([self.unpack(row[1]).decode()])
            row[2] = next(s for words in word_slices(text) for s in shingle_sets(words))
        return row[2]

    def linked(self, row: list, other: list) -> bool:
        one, two = self._shingles(row), self._shingles(other)
        if 100 * min(len(one), len(two)) < self.min_percent * max(len(one), len(two)):
            return False
        both = np.sort(np.concatenate([one, two]), kind="stable")
        shared = int((both[1:] == both[:-1]).sum())
        return 100 * shared >= self.min_percent * (len(one) + len(two) - shared)


class _Neighbourhood(_Comparison):
    """The last rows of an order."""

    def __init__(self, min_percent: int):
        super().__init__(min_percent)
        self.size = 0
        self.signatures = np.zeros((2 * REACH, ORDERS * DEPTH), np.uint16)
        self.firsts = np.zeros(2 * REACH, "S16")
        self.rows: list[list] = []

    def add(self, doc_id: int, first: bytes, signature: bytes, packed: bytes) -> Iterator[tuple[int, int]]:
        """Links of the next row of the order to rows before it, but for those that others imply."""
        if self.size == 2 * REACH:
            self.size = REACH
            self.signatures[:REACH], self.firsts[:REACH] = self.signatures[REACH:], self.firsts[REACH:]
            del self.rows[:REACH]
        row, at = [doc_id, packed, None], self.size
        self.signatures[at], self.firsts[at] = np.frombuffer(signature, np.uint16), first
        begin = max(0, at - REACH)
        if at and self.firsts[at - 1] == self.firsts[at]:
            near = np.flatnonzero(self.firsts[begin:at] == self.firsts[at]) + begin
            equal = (self.signatures[near] == self.signatures[at]).sum(axis=1)
            likely = equal >= self.least_equal
            near = near[likely][np.argsort(-equal[likely], kind="stable")]
            for other in near.tolist():
                one, two = self._find(doc_id), self._find(self.rows[other][0])
                if one != two and self.linked(row, self.rows[other]):
                    self.leader[max(one, two)] = min(one, two)
                    yield doc_id, self.rows[other][0]
        else:
            self.leader.clear()     # a new region: no row before it is compared any more
        self.rows.append(row)
        self.size += 1


def _links(min_percent: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order = _Neighbourhood(min_percent)
        for batch in batches:
            columns = [batch.column(i).to_pylist() for i in range(4)]
            links = [link for doc_id, key, signature, packed in zip(*columns)
                     for link in order.add(doc_id, key[:key.index(":") + 5].encode(), signature, packed)]
            left, right = list(zip(*links)) or [()] * 2
            yield pa.RecordBatch.from_arrays([pa.array(left, pa.int64()), pa.array(right, pa.int64())], ["a", "b"])

    return find


def with_neighbours(sets: DataFrame, docs: DataFrame) -> DataFrame:
    """doc_id, hashes and packed text of the documents that share a short prefix with another in any order."""
    near = (_in_order(sets.select("doc_id", "prefixes"), ORDERS, SHARED).select("doc_id", "key")
            .transform(map_texts, _with_neighbour, "doc_id long").distinct())
    texts = packed_texts(docs.join(near, "doc_id", "left_semi"))
    return stored(sets.select("doc_id", "prefixes").join(texts, "doc_id"), "texts-with-neighbours")


def neighbour_links(rows: DataFrame, min_percent: int = MIN_PERCENT) -> DataFrame:
    """Pairs ``a``, ``b`` of neighbours in an order with different, near-equal shingle sets.

    Links that follow from others of the same task are left out, as they join no further documents.
    """
    return (_in_order(rows, COMPARED, DEPTH).select("doc_id", "key", "prefixes", "packed")
            .transform(map_texts, _links(min_percent), "a long, b long"))


def _unpacked_sets(packed: pa.Array) -> Iterator[np.ndarray]:
    unpack = zstandard.ZstdDecompressor().decompress
    for text in packed:     # one at a time, as a few hundred packed texts may be long
        yield next(s for words in word_slices(pa.array([unpack(text.as_py()).decode()])) for s in shingle_sets(words))


def _kinds(shingles: np.ndarray) -> np.ndarray:
    return (shingles % np.uint64(KINDS)).astype(np.int64)


def _count_kinds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many documents the shingles of each kind occur."""
    totals = np.zeros(KINDS, np.int64)
    for batch in batches:
        for shingles in _unpacked_sets(batch.column(0)):
            totals += np.bincount(_kinds(shingles), minlength=KINDS)
    used = np.flatnonzero(totals)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], ["kind", "n"])


def _rarest(counts: bytes, min_percent: int):
    """A document's rarest shingles: as many as must hold one that it shares with any similar document.

    Two sets that are similar enough have so much in common that, in any fixed order of all shingles, the first few of each
    have one in common. For the smaller of the two sets fewer are enough; these are marked ``few``.
    """
    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        times = np.frombuffer(zstandard.ZstdDecompressor().decompress(counts), np.int64)
        for batch in batches:
            first, few, sizes, many = [np.empty(0, np.uint64)], [np.empty(0, bool)], [], []
            for shingles in _unpacked_sets(batch.column(2)):
                size = len(shingles)
                sizes.append(size)
                many.append(size + 1 - -(-min_percent * size // 100))
                first.append(shingles[np.lexsort((shingles, times[_kinds(shingles)]))[:many[-1]]])
                few.append(np.arange(many[-1]) < size + 1 - -(-2 * min_percent * size // (100 + min_percent)))
            row = np.repeat(np.arange(len(many)), many)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(first).view(np.int64)), pa.array(np.concatenate(few)),
                 pa.array(np.array(sizes, np.int64)[row]), batch.column(0).take(pa.array(row)), batch.column(1).take(pa.array(row))],
                ["shingle", "few", "size", "doc_id", "component"])

    return rarest


def _likely_pairs(min_percent: int):
    """Pairs with enough equal hashes."""
    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least_equal = _Comparison(min_percent).least_equal
        for batch in batches:
            one, two = (np.frombuffer(b"".join(batch.column(i).to_pylist()), np.uint16).reshape(-1, ORDERS * DEPTH) for i in (2, 3))
            yield batch.select([0, 1]).filter(pa.array((one == two).sum(axis=1) >= least_equal))

    return likely


def _linked_pairs(min_percent: int):
    """Pairs whose full sets are similar."""
    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        comparison, last = _Comparison(min_percent), [None, b"", None]
        for batch in batches:
            found = []
            for a, b, packed_a, packed_b in zip(*(c.to_pylist() for c in batch.columns)):
                last = last if last[0] == a else [a, packed_a, None]
                found.append(comparison.linked(last, [b, packed_b, None]))
            yield batch.select([0, 1]).filter(pa.array(found, pa.bool_()))

    return linked


def crowded_documents(rows: DataFrame, reached: DataFrame) -> DataFrame:
    """doc_id and component ``reached`` so far, for the documents of regions that are larger than a neighbourhood and still apart."""
    prefix = F.substring("prefixes", F.col("number") * (2 * DEPTH) + 1, F.lit(2 * SHARED))
    members = stored(
        rows.select("doc_id", "prefixes").join(reached, F.col("doc_id") == F.col("id"), "left")
        .select("doc_id", "prefixes", F.coalesce("component", "doc_id").alias("component"),
                F.explode(F.sequence(F.lit(0), F.lit(ORDERS - 1))).alias("number"))
        .select("doc_id", "component", F.xxhash64("number", prefix).alias("region")), "regions")
    apart = members.groupBy("region").agg(F.count("*").alias("size"), F.min("component").alias("least"), F.max("component").alias("most"))
    return members.join(apart.where((F.col("size") > REACH) & (F.col("least") < F.col("most"))), "region", "left_semi").select(
        "doc_id", "component").distinct()


def crowded_pairs(rows: DataFrame, reached: DataFrame, min_percent: int = MIN_PERCENT) -> DataFrame:
    """Pairs of documents that may link components ``reached`` so far, among the documents of crowded regions.

    Documents meet where they share one of their rarest shingles. What makes a region crowded, such as a common passage,
    is frequent and so brings no documents together that differ in the rest.
    """
    crowded = stored(crowded_documents(rows, reached).join(rows.select("doc_id", "packed"), "doc_id"), "crowded-documents")
    counted = (crowded.select("packed").transform(map_texts, _count_kinds, "kind long, n long").groupBy("kind")
               .agg(F.sum("n").alias("n")).toArrow())      # at most KINDS rows
    counts = np.zeros(KINDS, np.int64)
    counts[counted.column(0).to_numpy()] = counted.column(1).to_numpy()
    counts = zstandard.ZstdCompressor(level=1).compress(counts.tobytes())

    entries = stored(crowded.select("doc_id", "component", "packed").transform(
        map_texts, _rarest(counts, min_percent), "shingle long, few boolean, size long, doc_id long, component long"), "rarest-shingles")
    groups = (entries.groupBy("shingle", "component").count().groupBy("shingle")
              .agg(F.count("*").alias("components"), F.max(F.struct("count", "component")).alias("largest"))
              .where("components > 1").select("shingle", F.col("largest.component").alias("largest")))
    one, two = entries.join(groups, "shingle").where("component != largest").alias("one"), entries.alias("two")
    smaller = F.struct("one.size", "one.doc_id") < F.struct("two.size", "two.doc_id")
    pairs = one.join(two, "shingle").where(
        (F.col("one.component") != F.col("two.component")) & F.when(smaller, F.col("one.few")).otherwise(F.col("two.few"))
        & (100 * F.least("one.size", "two.size") >= min_percent * F.greatest("one.size", "two.size")))
    return pairs.select(F.least("one.doc_id", "two.doc_id").alias("a"), F.greatest("one.doc_id", "two.doc_id").alias("b")).distinct()


def crowded_links(rows: DataFrame, reached: DataFrame, min_percent: int = MIN_PERCENT) -> DataFrame:
    """All links between components ``reached`` so far, among the documents of crowded regions."""
    def with_both(pairs: DataFrame, column: str) -> DataFrame:
        for side in "ab":
            pairs = pairs.join(rows.select(F.col("doc_id").alias(side), F.col(column).alias(f"{column}_{side}")), side)
        return pairs.select("a", "b", f"{column}_a", f"{column}_b")

    likely = with_both(crowded_pairs(rows, reached, min_percent), "prefixes").transform(map_texts, _likely_pairs(min_percent), "a long, b long")
    return with_both(likely, "packed").transform(map_texts, _linked_pairs(min_percent), "a long, b long")


def components_of(rows: DataFrame, min_percent: int = MIN_PERCENT) -> DataFrame:
    """``id`` and ``component`` of all linked documents of ``rows``."""
    reached = smallest_reachable(neighbour_links(rows, min_percent))
    more = stored(crowded_links(rows, reached, min_percent), "links-of-crowded-regions")
    if more.isEmpty():
        return reached
    return smallest_reachable(reached.select(F.col("id").alias("a"), F.col("component").alias("b")).unionAll(more))


def near_duplicates(docs: DataFrame, min_percent: int = MIN_PERCENT) -> DataFrame:
    """Group documents linked by near-equal shingle sets, directly or through others.

    Reads ``doc_id`` (unique) and ``text``; other columns are ignored. Returns one row per input row:
    doc_id, n_shingles, component_id (the smallest doc_id reachable) and kept (it is that document).
    NULL, empty and blank texts have no shingles and are linked with nothing. A row without a
    doc_id can't be linked or named: its component_id is NULL and it is kept. Rows that repeat a
    doc_id are one document if their texts are equal.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    sets = stored(docs.transform(map_texts, _sets, SETS), "shingle-sets")
    groups = stored(sets.where("set_digest is not null and doc_id is not null").groupBy("set_digest")
                    .agg(F.min("doc_id").alias("doc_id"), F.first("prefixes").alias("prefixes")), "distinct-sets")
    reached = components_of(with_neighbours(groups, docs), min_percent)
    components = groups.join(reached, F.col("doc_id") == F.col("id"), "left").select(
        F.col("set_digest").alias("digest"), F.coalesce("component", "doc_id").alias("component"))
    return (
        sets.join(components, F.col("set_digest") == F.col("digest"), "left")
        .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
                .alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of near duplicates."""
    return near_duplicates(documents(spark, folder))
