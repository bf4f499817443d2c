"""Toxicity scores by the nearest labelled examples.

Texts are compared as TF-IDF vectors of their words and the beginnings of words, which also meet forms that no example has.
A feature that a text has more than
once is one more feature. Each is further weighted by how much it speaks for toxic texts among the examples; the many that say nothing weigh nothing.
The nearest examples by cosine come from an inverted index with block maxima: examples are kept in blocks, and each feature
with its largest weight in every block. These bound the cosines within a block, so most blocks are never
opened, and the result is that of a full search.

The nearest examples vote, the closer the more. A part of the examples is first scored with the rest alone. It shows
how often texts with such votes are toxic, which turns votes into probabilities, and how cautiously to weigh rare features.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolith.llm.storage import documents, map_texts, stored
from aerolith.llm.texts import Words, mix, range_hashes, word_slices

EXAMPLES = 20_000       # labelled texts learned from, shared out among languages; of more, those with the smallest id hashes
BEGINNINGS = (4, 5, 6)  # bytes
AGAIN = np.uint64(0xA24BAED4963EE407)   # added to the hash of a feature that a text has more than once
CAUTION = (5.0, 10.0, 20.0)   # average examples that may be added to those of each feature
LIFT = 3.0              # odds of being toxic, against the average, from which on a feature counts
BLOCK = 64              # examples
OPENED = 8              # blocks looked into first
NEIGHBOURS = 15
NEARNESS = 2            # power of a cosine that is its vote
PRIOR = 1.0             # weight of the rate of all examples among the votes
THRESHOLD = 0.3
SCORES = "doc_id long, held_out boolean, score double, predicted int, evidence array<long>"


def word_features(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of words and of their beginnings, each with the text that has it."""
    text = words.text_of_word()
    yield words.hashes, text
    lengths = words.ends - words.starts
    for kind, size in enumerate(BEGINNINGS, 1):
        long = np.flatnonzero(lengths >= size)
        starts = words.starts[long]
        yield mix(range_hashes(words.data, starts, starts + size) + np.uint64(kind)), text[long]


def _count_labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and other texts each feature occurs, apart for texts that check the votes."""
    for batch in batches:
        kinds = batch.column(1).to_numpy()
        for words in word_slices(batch.column(0)):
            hashes, texts = map(np.concatenate, zip(*word_features(words)))
            _, once, times = np.unique(mix(hashes + texts.astype(np.uint64)), return_index=True, return_counts=True)
            again = once[times > 1]
            hashes, texts = np.concatenate([hashes[once], mix(hashes[again] + AGAIN)]), np.concatenate([texts[once], texts[again]])
            different, where = np.unique(hashes, return_inverse=True)
            table = np.bincount(where * 4 + kinds[words.first_row + texts], minlength=4 * len(different)).reshape(-1, 4)
            yield pa.RecordBatch.from_arrays([pa.array(different.view(np.int64)), *map(pa.array, table.T.copy())], COUNTED)


COUNTED = ["feature", "fine", "toxic", "checked_fine", "checked_toxic"]


def ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All whole numbers from each start to its end, and how many these are."""
    sizes = ends - starts
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum()), sizes


@dataclass
class Vocabulary:
    """The features that count: sorted hashes, and a quick test for them."""

    hashes: np.ndarray

    def __post_init__(self):
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[(self.hashes >> np.uint64(44)).astype(np.int64)] = True
        again = mix(self.hashes + AGAIN)
        place = np.minimum(np.searchsorted(self.hashes, again), len(again) - 1)
        self.again = np.where(self.hashes[place] == again, place, -1) if len(again) else place      # feature of a repeated feature

    def __reduce__(self):
        return Vocabulary, (self.hashes,)

    def counts(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, feature and number of occurrences, for each feature of each text, in order of the texts."""
        found = [np.empty(0, np.int64)]
        for words in word_slices(column) if len(self.hashes) else ():
            for hashes, text in word_features(words):
                at = np.flatnonzero(self.maybe[(hashes >> np.uint64(44)).astype(np.int64)])
                place = np.minimum(np.searchsorted(self.hashes, hashes[at]), len(self.hashes) - 1)
                same = self.hashes[place] == hashes[at]
                found.append((words.first_row + text[at[same]]) * len(self.hashes) + place[same])
        keys, counts = np.unique(np.concatenate(found), return_counts=True)
        size = max(len(self.hashes), 1)
        texts, features = keys // size, keys % size
        more = np.flatnonzero(counts > 1)
        more = more[self.again[features[more]] >= 0]
        texts, features = np.append(texts, texts[more]), np.append(features, self.again[features[more]])
        order = np.argsort(texts, kind="stable")
        return texts[order], features[order], np.append(counts, np.ones(len(more), np.int64))[order]


def vectors(texts: np.ndarray, features: np.ndarray, counts: np.ndarray, weights: np.ndarray
            ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Text, features and unit-length weights of the texts that have any feature of some weight."""
    strength = (1 + np.log(counts)) * weights[features]
    some = strength > 0
    texts, features, strength = texts[some], features[some], strength[some]
    cuts = np.flatnonzero(np.append(True, texts[1:] != texts[:-1])) if len(texts) else np.empty(0, int)
    for begin, end in zip(cuts, np.append(cuts[1:], len(texts))):
        part = strength[begin:end]
        yield int(texts[begin]), features[begin:end], part / np.sqrt(part @ part)


class ExampleIndex:
    """For each feature the examples that have it, and its largest weight in each block of examples."""

    def __init__(self, examples: list[tuple[int, np.ndarray, np.ndarray]], toxic: np.ndarray, ids: np.ndarray, size: int):
        # examples with the same strongest feature lie together, so that few blocks have it
        examples = sorted(examples, key=lambda e: (int(e[1][e[2].argmax()]), -e[2].max()))
        rows = np.array([e[0] for e in examples], np.int64)
        self.toxic, self.ids = toxic[rows], ids[rows]
        self.blocks = -(-len(rows) // BLOCK)
        features = np.concatenate([e[1] for e in examples] or [np.empty(0, np.int64)])
        order = np.argsort(features, kind="stable")
        features = features[order]
        self.examples = np.repeat(np.arange(len(rows), dtype=np.int32), [len(e[1]) for e in examples])[order]
        self.weights = np.concatenate([e[2] for e in examples] or [np.empty(0)]).astype(np.float32)[order]
        block = self.examples // BLOCK
        runs = np.flatnonzero((np.diff(features, prepend=-1) != 0) | (np.diff(block, prepend=-1) != 0))     # a feature in a block
        self.run_starts = np.append(runs, len(features)).astype(np.int32)
        self.run_blocks = block[runs]
        self.highest = np.maximum.reduceat(self.weights, runs) if len(runs) else self.weights
        self.starts = np.searchsorted(features[runs], np.arange(size + 1)).astype(np.int32)

    def _cosines(self, runs: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Examples that occur in the ``runs``, and the sums of their products."""
        places, sizes = ranges(self.run_starts[runs], self.run_starts[runs + 1])
        sums = np.bincount(self.examples[places], self.weights[places] * np.repeat(weights, sizes)).round(6)
        found = np.flatnonzero(sums)
        return found, sums[found]

    def nearest(self, features: np.ndarray, weights: np.ndarray, k: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray]:
        """The k examples of the largest cosine above 0, and these cosines; of equal ones the smallest ids.

        The most promising blocks come first, then all that can still hold one of the k.
        """
        runs, sizes = ranges(self.starts[features], self.starts[features + 1])
        weights, blocks = np.repeat(weights, sizes), self.run_blocks[runs]
        limits = np.bincount(blocks, self.highest[runs] * weights, self.blocks) + 1e-5
        best, cosines, unopened = np.empty(0, np.int64), np.empty(0), np.ones(self.blocks, bool)
        for some in (np.argsort(-limits)[:OPENED], None):
            if some is None:
                some = np.flatnonzero(unopened & (limits >= (cosines[-1] if len(best) == k else 0)))
            unopened[some] = False
            opened = np.zeros(self.blocks, bool)
            opened[some] = True
            inside = opened[blocks]
            if inside.any():
                found, sums = self._cosines(runs[inside], weights[inside])
                best, cosines = np.append(best, found), np.append(cosines, sums)
                ranked = np.lexsort((self.ids[best], -cosines))[:k]
                best, cosines = best[ranked], cosines[ranked]
        return best, cosines

    def votes(self, features: np.ndarray, weights: np.ndarray, rate: float) -> tuple[float, np.ndarray]:
        """The share of toxic examples among the nearest, and the ids of the first three."""
        at, cosines = self.nearest(features, weights)
        votes = cosines**NEARNESS
        return float((votes @ self.toxic[at] + PRIOR * rate) / (votes.sum() + PRIOR)), self.ids[at[:3]]


def rising_rates(votes: np.ndarray, toxic: np.ndarray, rate: float) -> tuple[np.ndarray, np.ndarray]:
    """Votes and the rate of toxic texts at these votes, which never falls as votes rise.

    Neighbouring votes are merged until rates rise. One text of the average rate is added to each group, so none is certain.
    """
    groups: list[list[float]] = []      # lowest and highest vote, texts, toxic texts
    for vote in np.unique(votes):
        same = toxic[votes == vote]
        groups.append([vote, vote, len(same), same.sum()])
        while len(groups) > 1 and groups[-2][3] * groups[-1][2] >= groups[-1][3] * groups[-2][2]:
            _, high, n, bad = groups.pop()
            groups[-1][1:] = high, groups[-1][2] + n, groups[-1][3] + bad
    rates = np.maximum.accumulate([(bad + rate) / (n + 1) for *_, n, bad in groups] or [rate])
    return np.array([v for low, high, *_ in groups for v in (low, high)] or [0.0]), np.repeat(rates, 2)[:max(2 * len(groups), 1)]


@dataclass
class ToxicityModel:
    vocabulary: Vocabulary
    weights: np.ndarray
    index: ExampleIndex
    rate: float
    votes: np.ndarray       # and the probabilities they stand for
    rates: np.ndarray

    def score(self, column: pa.Array) -> tuple[np.ndarray, list]:
        """Probability and evidence for each text; texts without any feature have no votes."""
        votes, evidence = np.zeros(len(column)), [[] for _ in range(len(column))]
        for row, features, weights in vectors(*self.vocabulary.counts(column), self.weights):
            votes[row], evidence[row] = self.index.votes(features, weights, self.rate)
        return np.interp(votes, self.votes, self.rates), evidence


def _odds(fine, toxic, rate: float, caution: float):
    """How much more likely a text with a feature is toxic than the average one, with ``caution`` average texts added."""
    return (toxic + caution * rate) / (fine + caution * (1 - rate)) * ((1 - rate) / rate)


def _document_counts(docs: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """In how many of all documents each feature occurs."""
    size = len(vocabulary.hashes)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(size, np.int64)
        for batch in batches:
            totals += np.bincount(vocabulary.counts(batch.column(0))[1], minlength=size)
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], ["feature", "n"])

    found = docs.select("text").transform(map_texts, count, "feature long, n long").groupBy("feature").sum("n").toArrow()
    counts = np.zeros(size, np.int64)
    counts[found.column(0).to_numpy()] = found.column(1).to_numpy()
    return counts


def learn_toxicity(docs: DataFrame, examples: DataFrame) -> ToxicityModel:
    """Learn from ``examples`` (doc_id, text, toxic 0 or 1, checks), whose number is bounded; ``docs`` show how frequent features are.

    Examples that ``checks`` are scored with the others to choose CAUTION and to turn votes into probabilities.
    """
    total, toxic = examples.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    rate = toxic / max(total, 1)
    if not 0 < rate < 1:
        nothing = Vocabulary(np.empty(0, np.uint64))
        return ToxicityModel(nothing, np.empty(0), ExampleIndex([], np.empty(0), np.empty(0), 0), rate, np.zeros(1), np.array([rate]))

    # copies of one text would make all of its words look telling
    kind = F.col("toxic") + 2 * F.col("checks").cast("long")
    counted = (examples.select("text", kind.alias("kind")).dropDuplicates(["text"])
               .transform(map_texts, _count_labelled, ", ".join(f"{c} long" for c in COUNTED)).groupBy("feature")
               .agg(*(F.sum(c).alias(c) for c in COUNTED[1:])))
    everything = [F.col("fine") + F.col("checked_fine"), F.col("toxic") + F.col("checked_toxic")]
    telling = counted.where((_odds(*everything, rate, CAUTION[0]) >= LIFT) | (_odds(F.col("fine"), F.col("toxic"), rate, CAUTION[0]) >= LIFT))
    found = telling.toArrow()       # at most the features of EXAMPLES texts
    hashes, fine, bad, checked_fine, checked_bad = (found.column(i).to_numpy() for i in range(5))
    order = np.argsort(hashes.view(np.uint64))
    vocabulary = Vocabulary(hashes.view(np.uint64)[order])
    rarity = np.log((1 + docs.count()) / (1 + _document_counts(docs, vocabulary))) + 1

    def features_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, features, counts = vocabulary.counts(batch.column(1))
            cuts = np.searchsorted(texts, np.arange(batch.num_rows + 1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), batch.column(3), pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(features)),
                 pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(counts))], ["doc_id", "toxic", "checks", "features", "counts"])

    table = (examples.select("doc_id", "text", "toxic", "checks")
             .transform(map_texts, features_of, "doc_id long, toxic long, checks boolean, features array<long>, counts array<long>")
             .orderBy("doc_id", "toxic").toArrow().combine_chunks())
    ids, labels, checks = (table.column(i).to_numpy() for i in range(3))
    features, counts = (table.column(i).combine_chunks() for i in (3, 4))
    texts = np.repeat(np.arange(len(ids)), features.value_lengths().to_numpy())
    features, counts = features.flatten().to_numpy(), counts.flatten().to_numpy()

    def index_of(fine, bad, caution: float, known: np.ndarray) -> tuple[np.ndarray, ExampleIndex]:
        odds = _odds(fine, bad, rate, caution)[order]
        weights = np.where(odds >= LIFT, np.log(odds), 0) * rarity
        examples = [v for v in vectors(texts, features, counts, weights) if known[v[0]]]
        return weights, ExampleIndex(examples, labels, ids, len(weights))

    trials = []
    for caution in CAUTION:
        weights, index = index_of(fine, bad, caution, ~checks)
        votes = np.zeros(len(ids))
        for text, *vector in vectors(texts, features, counts, weights):
            if checks[text]:
                votes[text], _ = index.votes(*vector, rate)
        curve = rising_rates(votes[checks], labels[checks], rate)
        likely = np.interp(votes[checks], *curve)
        loss = -np.log(np.where(labels[checks] == 1, likely, 1 - likely)).mean() if checks.any() else 0.0
        trials.append((loss, caution, curve))
    _, caution, curve = min(trials, key=lambda t: t[:2])
    weights, index = index_of(fine + checked_fine, bad + checked_bad, caution, np.ones(len(ids), bool))
    return ToxicityModel(vocabulary, weights, index, rate, *curve)


def choose_examples(labelled: DataFrame, count: int = EXAMPLES) -> DataFrame:
    """About ``count`` rows of ``labelled`` (doc_id, lang), shared out so that small languages keep theirs."""
    sizes = labelled.groupBy("lang").count().collect()      # a row for each language
    shares, left = [], count
    for place, (lang, size) in enumerate(sorted(sizes, key=lambda row: row["count"])):
        taken = min(size, left // (len(sizes) - place))
        left -= taken
        shares.append((lang, taken / size))
    shares = F.broadcast(labelled.sparkSession.createDataFrame(shares, "of string, share double"))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / 1_000_003
    return labelled.join(shares, F.col("lang").eqNullSafe(F.col("of"))).where(place < F.col("share")).drop("of", "share", "lang")


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every text between 0 and 1 by its nearest labelled examples.

    Reads doc_id, text, lang and held_out of ``docs``, doc_id and toxic of ``labels``; other columns are ignored. Languages only
    share out the examples. Labels of held-out documents and NULL labels are not used, nor is anything but the text for a
    score. Returns the columns of SCORES; ``evidence`` has the ids of the three nearest examples. NULL and empty texts, like
    all texts without a telling feature, get the same low score. Repeated rows are scored each. Without labels all scores are 0.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("held_out", F.lit(False)).alias("held_out"), "text", "lang")
    known = (labels.where("toxic is not null and doc_id is not null").groupBy(F.col("doc_id").alias("labelled"))
             .agg(F.max("toxic").cast("long").alias("toxic")))
    shown = known.join(docs.where("not held_out").groupBy("doc_id").agg(F.min("lang").alias("lang")), F.col("labelled") == F.col("doc_id"))
    chosen = choose_examples(shown.select("doc_id", "lang", "toxic")).withColumnRenamed("doc_id", "labelled")
    examples = stored(docs.join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled"))
                      .select("doc_id", "text", "toxic", (F.crc32(F.concat(F.lit("check"), "doc_id")) % 4 == 0).alias("checks")),
                      "labelled-examples")
    # bounded by EXAMPLES; packed, as Spark keeps several copies
    model = docs.sparkSession.sparkContext.broadcast(zstandard.compress(pickle.dumps(learn_toxicity(docs, examples))))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learned = pickle.loads(zstandard.decompress(model.value))
        for batch in batches:
            scores, evidence = learned.score(batch.column(2))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(scores), pa.array((scores >= THRESHOLD).astype(np.int32)),
                 pa.array(evidence, pa.list_(pa.int64()))], ["doc_id", "held_out", "score", "predicted", "evidence"])

    return docs.select("doc_id", "held_out", "text").transform(map_texts, score, SCORES)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity; labels of a quarter of the documents, by a checksum of the id, are not learned from."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet")
    return score_toxicity(documents(spark, folder).withColumn("held_out", held_out), labels)
