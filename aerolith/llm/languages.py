"""The language of each text, and of each part of a text in several languages.

Each word gets a score per language: how likely the language spells it so, by its letter sequences in the texts
learned from. The script of a word, known by its range of characters, first narrows the languages that are asked. Then
the Viterbi algorithm labels all words of a text so that the sum of their scores is highest, where every
change of language costs a penalty. A foreign name therefore doesn't break a span, while a foreign sentence does.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolith.llm.storage import documents, map_texts
from aerolith.llm.texts import Words, mix, word_slices

UNKNOWN = "und"
SWITCH = 12.0           # penalty for a change of language between two words
MOST = 6.0              # by which one word can speak against a language
SMOOTHING = 0.1         # occurrences added to each letter after each two letters
ALPHABET = 64           # letters that these are shared among
BUCKETS = 1 << 16       # of hashed letter sequences
SCRIPT_SHARE = 0.01     # of a language's words, from which on a script counts as one of its own

# First character of the ranges in which a script lies; a range ends where the next one begins.
SCRIPTS = {
    0x0000: "Latin", 0x0370: "Greek", 0x0400: "Cyrillic", 0x0530: "Armenian", 0x0590: "Hebrew", 0x0600: "Arabic",
    0x0700: "other", 0x0750: "Arabic", 0x0780: "other", 0x08A0: "Arabic", 0x0900: "Devanagari", 0x0980: "Bengali",
    0x0A00: "Gurmukhi", 0x0A80: "Gujarati", 0x0B00: "Odia", 0x0B80: "Tamil", 0x0C00: "Telugu", 0x0C80: "Kannada",
    0x0D00: "Malayalam", 0x0D80: "Sinhala", 0x0E00: "Thai", 0x0E80: "Lao", 0x0F00: "Tibetan", 0x1000: "Myanmar",
    0x10A0: "Georgian", 0x1100: "Hangul", 0x1200: "Ethiopic", 0x13A0: "other", 0x1780: "Khmer", 0x1800: "Mongolian",
    0x18B0: "other", 0x1C80: "Cyrillic", 0x1C90: "Georgian", 0x1CC0: "other", 0x1D00: "Latin", 0x1F00: "Greek",
    0x2000: "other", 0x2C60: "Latin", 0x2C80: "other", 0x2DE0: "Cyrillic", 0x2E00: "other", 0x2E80: "Han",
    0x3040: "Kana", 0x3100: "Han", 0x3130: "Hangul", 0x3190: "Han", 0x31F0: "Kana", 0x3200: "other", 0x3400: "Han",
    0xA000: "other", 0xA640: "Cyrillic", 0xA6A0: "other", 0xA720: "Latin", 0xA800: "other", 0xAC00: "Hangul",
    0xD800: "other", 0xF900: "Han", 0xFB00: "Latin", 0xFB13: "Armenian", 0xFB1D: "Hebrew", 0xFB50: "Arabic",
    0xFE00: "other", 0xFE70: "Arabic", 0xFF00: "Latin", 0xFF66: "Kana", 0xFFA0: "Hangul", 0xFFE0: "other",
    0x20000: "Han", 0x323B0: "other",
}
NAMES = sorted(set(SCRIPTS.values()))


@lru_cache(1)
def _characters() -> tuple[np.ndarray, np.ndarray]:
    """For every character, whether it is a letter, and the number of its script."""
    letters = np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)
    scripts = np.repeat([NAMES.index(s) for s in SCRIPTS.values()], np.diff([*SCRIPTS, 0x110000])).astype(np.uint8)
    return letters, scripts


@dataclass
class Spelling:
    """The different words of a slice: each word's number among them, and the letter sequences of each."""

    number: np.ndarray      # of each word of the slice
    letters: np.ndarray     # in each different word
    script: np.ndarray      # of its first letter
    owner: np.ndarray       # different word that a letter sequence belongs to
    grams: np.ndarray       # bucket of three characters
    contexts: np.ndarray    # bucket of the first two of them

    @classmethod
    def of(cls, words: Words) -> Spelling:
        letters, scripts = _characters()
        _, first, number = np.unique(words.hashes, return_index=True, return_inverse=True)
        data = words.data.tobytes()
        spelled = [data[s:e] for s, e in zip(words.starts[first].tolist(), words.ends[first].tolist())]
        text = b" ".join([b"", *spelled, b""]).decode("utf-8", "replace").lower()
        points = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
        border, letter = points == 0x20, letters[points]
        owner = np.cumsum(border) - 1 - border
        where = np.flatnonzero(letter)
        first_letter = np.searchsorted(owner[where], np.arange(len(first)))
        script = scripts[points[where[np.minimum(first_letter, len(where) - 1)]]] if len(where) else np.zeros(len(first), np.uint8)

        signs = np.where(letter, points, 0x20).astype(np.uint64)
        at = np.flatnonzero(letter[1:] | letter[:-1]) + 1       # letters, and what ends a run of them
        before = signs[at - 1]
        context = np.where(before == 0x20, before, signs[np.maximum(at - 2, 0)]) << np.uint64(21) | before
        bucket = lambda values: (mix(values) % np.uint64(BUCKETS)).astype(np.int64)
        return cls(number, np.bincount(owner[where], minlength=len(first)), script, owner[at],
                   bucket(context << np.uint64(21) | signs[at]), bucket(~context))


def _count_letters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each language has each letter sequence, each beginning of one, and each script."""
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        languages = batch.column(1).dictionary_encode()
        names, codes = languages.dictionary.to_pylist(), languages.indices.to_numpy()
        for words in word_slices(batch.column(0)):
            spelling = Spelling.of(words)
            different, spoken = len(spelling.letters), codes[words.first_row + words.text_of_word()]
            for code in np.unique(spoken).tolist():
                times = np.bincount(spelling.number[spoken == code], minlength=different)
                total = totals.setdefault(names[code], np.zeros(2 * BUCKETS + len(NAMES)))
                weights = times[spelling.owner]
                total[:BUCKETS] += np.bincount(spelling.grams, weights, BUCKETS)
                total[BUCKETS:2 * BUCKETS] += np.bincount(spelling.contexts, weights, BUCKETS)
                total[2 * BUCKETS:] += np.bincount(spelling.script, times * (spelling.letters > 0), len(NAMES))
    for name, total in totals.items():
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array([name] * len(used), pa.string()), pa.array(used, pa.int32()), pa.array(total[used].astype(np.int64))],
            ["lang", "feature", "n"])


@dataclass
class LanguageModel:
    """What is known of each language; its size depends on the number of languages only."""

    languages: list[str]
    grams: np.ndarray       # logarithm of occurrences, by bucket and language
    contexts: np.ndarray
    scripts: np.ndarray     # which scripts a language is written in

    def word_scores(self, spelling: Spelling) -> np.ndarray:
        """For each different word and language, how much less likely it is than in the best language of its script."""
        sums = np.empty((len(spelling.letters), len(self.languages)), np.float32)
        for i in range(len(self.languages)):
            likely = self.grams[spelling.grams, i] - self.contexts[spelling.contexts, i]
            sums[:, i] = np.bincount(spelling.owner, likely, len(sums))
        asked = self.scripts[spelling.script]
        asked |= ~asked.any(axis=1, keepdims=True)
        sums = np.where(asked, sums, -np.inf)
        best = sums.max(axis=1, keepdims=True)
        return np.maximum(sums - best, -MOST)


def learn_languages(docs: DataFrame) -> LanguageModel:
    """Learn from the ``text`` of all rows with a ``lang``; NULL texts and rows without a lang teach nothing."""
    counted = (docs.where("lang is not null and text is not null").select("text", "lang")
               .transform(map_texts, _count_letters, "lang string, feature int, n long")
               .groupBy("lang", "feature").agg(F.sum("n").alias("n")).toArrow())   # a bounded number for each language
    found = counted.column("lang").combine_chunks().dictionary_encode()
    names = found.dictionary.to_pylist() if len(found) else []
    languages = sorted(names)
    counts = np.zeros((2 * BUCKETS + len(NAMES), len(languages)), np.float32)
    if languages:
        column = np.array([languages.index(n) for n in names])[found.indices.to_numpy()]
        counts[counted.column("feature").to_numpy(), column] = counted.column("n").to_numpy()
    scripts = counts[2 * BUCKETS:]
    return LanguageModel(
        languages, np.log(counts[:BUCKETS] + np.float32(SMOOTHING)),
        np.log(counts[BUCKETS:2 * BUCKETS] + np.float32(SMOOTHING * ALPHABET)),
        scripts > SCRIPT_SHARE * scripts.sum(axis=0))


def best_labels(scores: np.ndarray, bounds: np.ndarray, switch: float) -> np.ndarray:
    """The labels with the highest sum of scores less ``switch`` for each change, for each text from bound to bound.

    All texts advance by a word at a time, the longest first, so that a step works on whole arrays.
    """
    lengths = np.diff(bounds)
    order = np.argsort(-lengths, kind="stable")
    starts = bounds[:-1][order]
    running = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), "left").tolist()   # texts with a word there
    labels = np.zeros(len(scores), np.int16)
    changed = np.zeros(scores.shape, bool)      # whether the best way to a word's label comes from another label
    best = np.zeros(len(scores), np.int16)
    sums = np.zeros((len(starts), scores.shape[1]), scores.dtype)
    for step, active in enumerate(running):
        at, now = starts[:active] + step, sums[:active]
        changed[at] = now < -switch
        np.maximum(now, -switch, out=now)
        now += scores[at]
        best[at] = now.argmax(axis=1)
        now -= now.max(axis=1, keepdims=True)
    for step in range(len(running) - 1, -1, -1):
        at = starts[:running[step]] + step
        ended = running[step + 1] if step + 1 < len(running) else 0
        labels[at[ended:]] = best[at[ended:]]
        after = at[:ended] + 1
        labels[at[:ended]] = np.where(changed[after, labels[after]], best[at[:ended]], labels[after])
    return labels


SPANS = "doc_id long, held_out boolean, lang_pred string, score double, spans array<struct<lang: string, start: long, end: long>>"


def _label(model: LanguageModel, switch: float):
    count = len(model.languages)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, letters, sizes, starts, ends = [], [], [], [], []
            for words in word_slices(batch.column(2)):
                spelling = Spelling.of(words)
                scores.append(model.word_scores(spelling)[spelling.number])
                letters.append(spelling.letters[spelling.number])
                sizes.append(np.diff(words.bounds))
                characters = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])
                before = characters[words.offsets[:-1]][words.text_of_word()]
                starts.append(characters[words.starts] - before)
                ends.append(characters[words.ends] - before)
            if not scores:
                continue
            scores, letters, sizes, starts, ends = map(np.concatenate, (scores, letters, sizes, starts, ends))
            bounds = np.concatenate([[0], np.cumsum(sizes)])
            text = np.repeat(np.arange(batch.num_rows), sizes)
            labels = best_labels(scores, bounds, switch)

            share = np.bincount(text * count + labels, letters, batch.num_rows * count).reshape(-1, count)
            chosen, total = share.argmax(axis=1), share.sum(axis=1)
            own = labels == chosen[text]
            evidence = np.stack([np.bincount(text, scores[:, i] * own, batch.num_rows) for i in range(count)], axis=1)
            against = np.exp(evidence - evidence[np.arange(len(chosen)), chosen][:, None]).sum(axis=1)
            score = share[np.arange(len(chosen)), chosen] / np.maximum(total, 1) / against

            first = np.flatnonzero(np.append(True, (labels[1:] != labels[:-1]) | (text[1:] != text[:-1]))) if len(text) else text
            first = first[total[text[first]] > 0]
            last = np.append(first[1:], len(text)) - 1
            last = np.minimum(last, bounds[text[first] + 1] - 1)
            names = pa.array([*model.languages, UNKNOWN], pa.string())
            spans = pa.StructArray.from_arrays(
                [names.take(pa.array(labels[first])), pa.array(starts[first], pa.int64()), pa.array(ends[last], pa.int64())],
                ["lang", "start", "end"])
            offsets = pa.array(np.searchsorted(text[first], np.arange(batch.num_rows + 1)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), names.take(pa.array(np.where(total > 0, chosen, count))),
                 pa.array(np.where(total > 0, score, 0.0)), pa.ListArray.from_arrays(offsets, spans)],
                ["doc_id", "held_out", "lang_pred", "score", "spans"])

    return label


def label_languages(docs: DataFrame, model: LanguageModel, switch: float = SWITCH) -> DataFrame:
    """Label every text with a language of the model.

    Reads doc_id, held_out (passed on) and text; other columns are ignored. Returns the columns of SPANS: the language
    with most letters, and a score from 0 to 1, the share of letters in that language times its probability against the
    others. ``spans`` has first character and end of each part in one language, counted from 0.
    NULL texts and texts without a letter are ``und`` with score 0 and no spans; so are all if the model knows no language.
    Repeated rows are labelled each.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "held_out", "text")
    if not model.languages:
        return docs.selectExpr("doc_id", "held_out", f"'{UNKNOWN}' as lang_pred", "0d as score",
                               "cast(array() as array<struct<lang: string, start: long, end: long>>) as spans")
    return docs.transform(map_texts, _label(model, switch), SPANS)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language; a third of the documents, by a checksum of the id, is not learned from."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = documents(spark, folder).withColumn("held_out", held_out)
    return label_languages(docs, learn_languages(docs.where("not held_out")))
