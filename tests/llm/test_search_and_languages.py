"""Hard negatives, collocations and languages, on rows made up for the tests."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from aerolith.llm import collocations, hard_negatives, languages

VECTORS = "vec_id long, embedding array<float>, label int, size int, rank string"


def negatives_by_search(rows, asks, positives=5, negatives=3):
    """The whole result by sorting all rows for every anchor."""
    known = {i: (label, [math.floor(256 * x) for x in v]) for i, v, label, *_ in rows
             if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)}
    found = set()
    for anchor in filter(asks, known):
        label, vector = known[anchor]
        scores = {i: sum(a * b for a, b in zip(v, vector)) for i, (_, v) in known.items() if len(v) == len(vector)}
        ranked = sorted(scores, key=lambda i: (-scores[i], i))
        for positive in [i for i in ranked if known[i][0] == label and i != anchor][:positives]:
            score = scores[positive]
            fitting = [i for i in ranked if known[i][0] != label and 50 * score <= 100 * scores[i] <= 95 * score]
            found |= {(anchor, positive, k, i, score, scores[i]) for k, i in enumerate(fitting[:negatives], 1)}
    return found


def vectors(seed, count=400, size=24):
    rnd = np.random.default_rng(seed)
    centres = rnd.normal(size=(4, size))
    rows = [(i, (centres[i % 4] * 0.4 + rnd.normal(size=size) * 0.3).tolist(), int(rnd.integers(0, 4)), 1, "x") for i in range(count)]
    copy = rows[3][1]
    rows += [(count + i, copy, i % 2, None, None) for i in range(60)]       # ties
    return rows + [(1000, None, 1, 0, ""), (1010, copy, None, 0, ""), (1020, [*copy[:-1], None], 1, 0, ""),
                   (1030, [*copy[:-1], float("nan")], 1, 0, ""), (1040, [*copy[:-1], float("inf")], 1, 0, ""),
                   (1050, [], 1, 0, ""), (1060, copy[:5], 1, 0, ""), (1070, copy[:5], 1, 0, ""), (1080, [0.0] * size, 1, 0, "")]


@pytest.mark.parametrize("together,block", [(512, 8192), (16, 50)])
def test_hard_negatives(spark, monkeypatch, together, block):
    monkeypatch.setattr(hard_negatives, "TOGETHER", together)
    monkeypatch.setattr(hard_negatives, "ROW_BLOCK", block)
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", block)
    rows = vectors(1)
    found = hard_negatives.hard_negatives(spark.createDataFrame(rows + rows[:5], VECTORS), "vec_id % 10 = 0")
    float32 = [(i, v and [x if x is None else float(np.float32(x)) for x in v], *rest) for i, v, *rest in rows]
    assert {tuple(r) for r in found.collect()} == negatives_by_search(float32, lambda i: i % 10 == 0)


def test_bounds_hold_and_rule_rows_out():
    rnd = np.random.default_rng(2)
    one, two = rnd.normal(size=(30, 64)), np.repeat(rnd.normal(size=(50, 8)), 8, axis=1)
    anchors, rows = (hard_negatives.Side(np.arange(len(v)), np.zeros(len(v)), v) for v in (one, two))
    scores = one @ two.T
    for (means, spreads), (row_means, row_spreads) in zip(anchors.levels, rows.levels):
        middle, around = means @ row_means.T, spreads @ row_spreads.T
        assert (middle - around <= scores + 1e-9).all() and (scores <= middle + around + 1e-9).all()
    least = scores.max(axis=1)
    at, among = hard_negatives.in_question(anchors, rows, np.arange(30), np.arange(50), least, np.full(30, np.inf))
    assert set(scores.argmax(axis=1)) <= set(among) and len(among) < 50


def test_scores_beyond_doubles_are_exact():
    one, two = np.array([[2.0**40, 3.0]]), np.array([[2.0**20, 1.0]])
    assert hard_negatives.exact_scores(one, two)[0, 0] == 2**60 + 3


def test_no_vectors(spark):
    assert hard_negatives.hard_negatives(spark.createDataFrame([], VECTORS), "vec_id % 10 = 0").count() == 0


LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def collocations_by_count(rows, least, max_words, first):
    counts, totals, out = defaultdict(Counter), Counter(), set()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            found = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(found)
            for size in range(1, max_words + 1):
                counts[lang].update(tuple(found[i:i + size]) for i in range(len(found) - size + 1))
    for lang, count in counts.items():
        frequent = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        dropped = {p[i:i + size] for p, a in frequent.items() for size in range(2, len(p)) for i in range(len(p) - size + 1)
                   if 100 * a >= 50 * count[p[i:i + size]]}
        ranked = []
        for p, a in frequent.items():
            if p not in dropped:
                score, _, left, right = min((10**6 * a * a // (count[p[:k]] * count[p[k:]]), k, count[p[:k]], count[p[k:]])
                                            for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), left, right))
        out |= {(lang, k, p.decode(), -a, left, right, totals[lang], -score)
                for k, (score, a, p, left, right) in enumerate(sorted(ranked)[:first], 1)}
    return out


@pytest.mark.parametrize("max_words,first,bits", [(3, 2000, 64), (4, 7, 64), (3, 2000, 9), (2, 5, 64)])
def test_collocations(spark, max_words, first, bits):
    """With names of 9 bits, nearly all phrases share one with others."""
    rnd = random.Random(4)
    rows = []
    for i in range(150):
        text = "".join(rnd.choice(["New York ", "the  ", "of\tthe ", "éa ", "ÉA, ", "b! ", "c\n", "long phrase with words ", f"w{i % 9} "])
                       for _ in range(rnd.randint(0, 60)))
        rows.append((i % 140, text, rnd.choice(["en", "de", None]), "x", 5))
    rows += [(None, "New York " * 20, "fr", None, None), (200, None, "en", None, None), (201, "", "es", None, None),
             (202, "x" * 1_200_000 + " the end" * 20, "en", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, name string, n int")
    found = {tuple(r) for r in collocations.collocations(docs, least=10, max_words=max_words, first=first, bits=bits).collect()}
    assert found == collocations_by_count([(r[2], r[1]) for r in rows], 10, max_words, first)
    assert collocations.collocations(docs.limit(0)).count() == 0


SYLLABLES = {"xx": ["ka", "tu", "mo"], "yy": ["bri", "esh", "ent"], "ru": ["да", "не", "го"]}


def speech(rnd, lang, count):
    return " ".join("".join(rnd.choice(SYLLABLES[lang]) for _ in range(3)) for _ in range(count))


def test_languages(spark):
    rnd = random.Random(6)
    ddl = "doc_id long, text string, lang string, held_out boolean, spans string"
    known = [(i, speech(rnd, lang, 40), lang, False, None) for i, lang in enumerate([*SYLLABLES] * 20)]
    model = languages.learn_languages(spark.createDataFrame([*known, (900, None, "xx", False, ""), (901, "a", None, False, "")], ddl))
    assert model.languages == ["ru", "xx", "yy"]
    mixed = speech(rnd, "xx", 30) + ". " + speech(rnd, "yy", 10)
    asked = [(100, speech(rnd, "xx", 3), None, True, ""), (101, mixed, None, None, ""), (102, speech(rnd, "ru", 1), "xx", True, ""),
             (103, None, "xx", True, ""), (104, "", "xx", True, ""), (105, " 12 ?! ", "xx", True, ""), (106, "漢字", None, True, ""),
             (100, speech(rnd, "yy", 200_000), None, True, ""), (None, speech(rnd, "yy", 5), None, True, "")]
    rows = languages.label_languages(spark.createDataFrame(asked, ddl), model).orderBy("doc_id", "lang_pred").collect()
    assert [r.lang_pred for r in rows] == ["yy", "xx", "yy", "xx", "ru", "und", "und", "und", "ru"]
    assert all(0 <= r.score <= 1 for r in rows) and rows[-1].score < 0.5 < rows[4].score
    assert [(s.lang, mixed[s.start:s.end]) for s in rows[3].spans] == [("xx", mixed.split(" " + mixed.split(". ")[1])[0]),
                                                                       ("yy", mixed.split(". ")[1])]
    nothing = languages.learn_languages(spark.createDataFrame([], ddl))
    assert {r.lang_pred for r in languages.label_languages(spark.createDataFrame(asked, ddl), nothing).collect()} == {"und"}
    assert languages.label_languages(spark.createDataFrame([], ddl), model).count() == 0


def test_labels_have_the_highest_sum():
    rnd = np.random.default_rng(3)
    scores, bounds, switch = rnd.normal(size=(60, 3)), np.array([0, 7, 7, 8, 40, 60]), 1.5
    labels = languages.best_labels(scores.copy(), bounds, switch)
    for begin, end in zip(bounds, bounds[1:]):
        ways = {label: 0.0 for label in range(3)}
        for row in scores[begin:end]:
            ways = {b: row[b] + max(total - switch * (a != b) for a, total in ways.items()) for b in ways}
        mine = labels[begin:end]
        total = scores[np.arange(begin, end), mine].sum() - switch * (mine[1:] != mine[:-1]).sum()
        assert end == begin or np.isclose(total, max(ways.values()))
