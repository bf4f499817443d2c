"""Hard negatives: rows of another label that score high against an anchor, but below its positives.

Every anchor is compared with all rows, in blocks of bounded size. Before a block's scores are computed, summaries
rule most of them out. A vector is cut into segments, and each segment is summed up by its mean and its standard
deviation. For two segments of m components, m * (product of the means) plus or minus m * (product of the deviations)
bounds their share of the inner product. A few long segments are tried first and then more, shorter ones, each time
only for the anchors and rows that are still in question. What remains is scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolith.llm.storage import stored

SCALE = 256             # components become floor(SCALE * x)
POSITIVES = 5
NEGATIVES = 3
LOWEST, HIGHEST = 50, 95    # a negative's score in percent of the positive's
SEGMENTS = (4, 16)      # into which a vector is cut, coarse to fine
ANCHOR_BLOCK = 8192     # anchors and rows that are compared in one group
ROW_BLOCK = 8192
TOGETHER = 512          # anchors or rows whose scores are in memory at once
FOUND = "anchor_id long, place int, other_id long, score long"


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Scaled vectors as bytes of doubles; rows with a missing or non-finite component are left out."""
    for batch in batches:
        ids, labels, vectors = batch.columns
        sizes = np.diff(vectors.offsets.to_numpy()) if len(vectors) else np.empty(0, np.int64)
        ends = np.cumsum(sizes)
        values = np.floor(SCALE * vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
        bad = np.concatenate([[0], np.cumsum(~np.isfinite(values))])
        good = np.flatnonzero(bad[ends] == bad[ends - sizes])
        yield pa.RecordBatch.from_arrays(
            [ids.take(pa.array(good)), labels.take(pa.array(good)), pa.array(sizes[good], pa.int32()),
             pa.array([values[ends[i] - sizes[i]:ends[i]].tobytes() for i in good], pa.binary())],
            ["vec_id", "label", "size", "vector"])


def summaries(vectors: np.ndarray, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean and deviation of each segment, both times the root of its length."""
    size = vectors.shape[1]
    cuts = np.unique(np.linspace(0, size, segments + 1).astype(int))[:-1]
    lengths = np.diff(np.append(cuts, size))
    means = np.add.reduceat(vectors, cuts, axis=1) / lengths
    apart = vectors - np.repeat(means, lengths, axis=1)
    return means * np.sqrt(lengths), np.sqrt(np.add.reduceat(apart * apart, cuts, axis=1))


def exact_scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers. Doubles are exact up to 2^53; beyond that Python's integers are used."""
    if anchors.size and rows.size and np.abs(anchors).max() * np.abs(rows).max() * anchors.shape[1] >= 2**53:
        whole = np.vectorize(int, otypes=[object])
        return whole(anchors) @ whole(rows).T
    return anchors @ rows.T


class Side:
    """Vectors with their ids, labels and summaries."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.levels = [summaries(vectors, s) for s in SEGMENTS if s < vectors.shape[1]]

    @classmethod
    def of(cls, table: pa.Table) -> Side:
        vectors = np.frombuffer(b"".join(table["vector"].to_pylist()), np.float64)
        return cls(table["vec_id"].to_numpy(), table["label"].to_numpy(), vectors.reshape(table.num_rows, -1 if len(vectors) else 0))

    def parts(self) -> Iterator[np.ndarray]:
        for begin in range(0, len(self.ids), TOGETHER):
            yield np.arange(begin, min(begin + TOGETHER, len(self.ids)))


def in_question(anchors: Side, rows: Side, at: np.ndarray, among: np.ndarray, least: np.ndarray,
                most: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which anchors ``at`` and rows ``among`` may score between ``least`` and ``most``, given for each anchor."""
    for (means, spreads), (row_means, row_spreads) in zip(anchors.levels, rows.levels):
        middle, around = means[at] @ row_means[among].T, spreads[at] @ row_spreads[among].T
        around += 1e-9 * (np.abs(middle) + around) + 1e-6      # rounding
        open_pairs = (middle + around >= least[at, None]) & (middle - around <= most[at, None])
        at, among = at[open_pairs.any(axis=1)], among[open_pairs.any(axis=0)]
    return at, among


class Best:
    """The ``k`` highest scores of each anchor so far; of equal ones the smallest ids."""

    def __init__(self, anchors: int, k: int):
        self.k = k
        self.bar = np.full(anchors, -np.inf)    # the lowest of k scores, once there are as many
        self.at, self.scores, self.ids = np.empty(0, np.int64), np.empty(0), np.empty(0, np.int64)

    def add(self, at: np.ndarray, scores: np.ndarray, allowed: np.ndarray, ids: np.ndarray) -> None:
        """Consider scores of the anchors ``at`` (down) with the rows ``ids`` (across) where ``allowed``."""
        allowed = allowed & (scores >= self.bar[at, None])
        if scores.shape[1] > self.k and scores.dtype != object:
            known = np.where(allowed, scores, -np.inf)
            allowed &= scores >= np.partition(known, -self.k, axis=1)[:, -self.k, None]
        down, across = np.nonzero(allowed)
        if not len(down):
            return
        where = np.concatenate([self.at, at[down]])
        values = np.concatenate([self.scores, scores[down, across]])
        others = np.concatenate([self.ids, ids[across]])
        order = np.lexsort((others, -values, where))
        where, values, others = where[order], values[order], others[order]
        rank = np.arange(len(where)) - np.searchsorted(where, where)
        kept = rank < self.k
        self.at, self.scores, self.ids = where[kept], values[kept], others[kept]
        full = rank == self.k - 1
        self.bar[where[full]] = values[full].astype(np.float64)


def _found(anchors: Side, best: list[Best]) -> pa.Table:
    columns = [
        pa.array(np.concatenate([anchors.ids[b.at] for b in best]), pa.int64()),
        pa.array(np.concatenate([np.full(len(b.at), i) for i, b in enumerate(best)]), pa.int32()),
        pa.array(np.concatenate([b.ids for b in best]), pa.int64()),
        pa.array([int(s) for b in best for s in b.scores], pa.int64()),
    ]
    return pa.Table.from_arrays(columns, ["anchor_id", "place", "other_id", "score"])


def _sides(table: pa.Table) -> tuple[pa.Table, Side, Side]:
    asks = table["asks"].to_numpy()
    asking = table.filter(pa.array(asks))
    return asking, Side.of(asking), Side.of(table.filter(pa.array(~asks)))


def _nearest_of_label(count: int):
    def search(table: pa.Table) -> pa.Table:
        _, anchors, rows = _sides(table)
        best = Best(len(anchors.ids), count)
        for part in anchors.parts():
            for among in rows.parts():
                at, among = in_question(anchors, rows, part, among, best.bar, np.full(len(best.bar), np.inf))
                allowed = (anchors.labels[at, None] == rows.labels[among]) & (anchors.ids[at, None] != rows.ids[among])
                best.add(at, exact_scores(anchors.vectors[at], rows.vectors[among]), allowed, rows.ids[among])
        return _found(anchors, [best])

    return search


def _below_positives(count: int, lowest: int, highest: int):
    def search(table: pa.Table) -> pa.Table:
        asking, anchors, rows = _sides(table)
        positives = [p or [] for p in asking["positive_scores"].to_pylist()]
        places = max(map(len, positives), default=0)
        least, most = np.full((places, len(positives)), np.inf), np.full((places, len(positives)), -np.inf)
        for i, scores in enumerate(positives):
            for place, score in enumerate(scores):      # whole scores s with lowest * score <= 100 * s <= highest * score
                least[place, i], most[place, i] = -(-lowest * score // 100), highest * score // 100
        best = [Best(len(positives), count) for _ in range(places)]
        for part in anchors.parts() if places else ():
            for among in rows.parts():
                bars = np.min([np.maximum(b.bar, low) for b, low in zip(best, least)], axis=0)
                at, among = in_question(anchors, rows, part, among, bars, most.max(axis=0))
                scores = exact_scores(anchors.vectors[at], rows.vectors[among])
                other = anchors.labels[at, None] != rows.labels[among]
                for b, low, high in zip(best, least, most):
                    b.add(at, scores, other & (scores >= low[at, None]) & (scores <= high[at, None]), rows.ids[among])
        return _found(anchors, best) if best else _found(anchors, [Best(0, count)])

    return search


def _search(anchors: DataFrame, rows: DataFrame, blocks: tuple[int, int], function, k: int) -> DataFrame:
    """The ``k`` best rows for each anchor and place, from all pairs of an anchor block and a row block."""
    anchor_blocks, row_blocks = blocks
    own = "pmod(xxhash64(vec_id), {})".format
    every = "explode(sequence(0, {} - 1))".format
    sides = (
        anchors.select("vec_id", "label", "size", "vector", "positive_scores", F.lit(True).alias("asks"),
                       F.expr(own(anchor_blocks)).cast("int").alias("a"), F.expr(every(row_blocks)).alias("r"))
        .unionByName(rows.select("vec_id", "label", "size", "vector", F.lit(None).cast("array<long>").alias("positive_scores"),
                                 F.lit(False).alias("asks"), F.expr(own(row_blocks)).cast("int").alias("r"),
                                 F.expr(every(anchor_blocks)).alias("a")))
    )
    found = sides.groupBy("size", "a", "r").applyInArrow(function, FOUND)
    order = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "other_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, anchors: str, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   lowest: int = LOWEST, highest: int = HIGHEST) -> DataFrame:
    """For each anchor and each of its best positives, the best rows of another label that score clearly lower.

    Reads ``vec_id``, ``label`` and ``embedding`` (numbers); other columns are ignored. ``anchors`` is a condition on
    vec_id. Scores are inner products of the scaled components; a higher score is better, then the smaller
    vec_id. Positives are the anchor's best other rows of its label. A negative scores ``lowest`` to ``highest`` percent
    of its positive. Returns anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    Rows with a NULL id, label, vector or component, or one that is not finite, take no part. Rows that repeat a
    vec_id count once (the smallest label and vector). Vectors of different lengths are never compared.
    Anchors without positives or negatives, like an empty table, give no rows.
    """
    packed = (
        vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("embedding").cast("array<double>"))
        .where("vec_id is not null and label is not null and embedding is not null")
        .mapInArrow(_packed, "vec_id long, label long, size int, vector binary")
        .groupBy("vec_id").agg(F.min(F.struct("label", "size", "vector")).alias("row")).select("vec_id", "row.*")
    )
    rows = stored(packed, "scaled-vectors")
    asking = rows.where(anchors)
    total, asked = rows.agg(F.count("*"), F.count_if(F.expr(anchors))).first()
    blocks = -(-asked // ANCHOR_BLOCK) or 1, -(-total // ROW_BLOCK) or 1

    unknown = F.lit(None).cast("array<long>")
    near = stored(_search(asking.withColumn("positive_scores", unknown), rows, blocks, _nearest_of_label(positives), positives)
                  .select("anchor_id", F.col("rank").alias("at"), F.col("other_id").alias("positive_id"),
                          F.col("score").alias("positive_score")), "positives")
    scores = near.groupBy("anchor_id").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("at", "positive_score"))), lambda p: p["positive_score"])
        .alias("positive_scores"))
    with_scores = asking.join(scores, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id")
    below = _search(with_scores, rows, blocks, _below_positives(negatives, lowest, highest), negatives)
    below = below.withColumn("at", F.col("place") + 1)
    return near.join(below, ["anchor_id", "at"]).select(
        "anchor_id", "positive_id", "rank", F.col("other_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))


def mined_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every fiftieth vector, after each seventh label is moved on by one to stand for wrong labels."""
    vectors = spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(vectors.withColumn("label", moved), "vec_id % 50 = 0")
