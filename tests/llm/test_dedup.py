"""Exact, near and passage-level de-duplication against brute force, on texts made up for the tests."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest

from aerolith.llm import exact_dedup, near_dup, repeats

DDL = "doc_id long, text string"
SPACES = dict.fromkeys(map(ord, " \t\n\x0b\x0c\r"))
WORDS = ["alpha", "be", "cé", "delta", "of", "the", "Xyz", "q"]


def words(rnd, n):
    return " ".join(rnd.choice(WORDS) + str(rnd.randint(0, 200)) for _ in range(n))


def corpus(seed=3, size=120):
    rnd = random.Random(seed)
    line, docs = words(rnd, 40), []
    for i in range(size):
        text = words(rnd, rnd.randint(1, 80))
        kind = rnd.randint(0, 7)
        if kind == 0:
            text += "\n" + line
        elif kind == 1:
            text = line + text + line[:150]
        elif kind == 2:
            text = "a" * rnd.randint(90, 400) + text + "ab" * 120
        elif kind == 3 and docs:
            text = docs[rnd.randrange(len(docs))][1]
        elif kind == 4 and docs:
            base = docs[rnd.randrange(len(docs))][1].split(" ")
            base[len(base) // 2] = "changed"
            text = " ".join(base)
        docs.append((i * 3, text))
    return docs + [(5000, None), (5001, ""), (5002, " \n "), (5003, "x" * 100), (5004, "one two"), (5005, "ONE  two")]


def test_exact_duplicates(spark):
    docs = corpus() + [(7000, "  spaced out "), (7001, "spacedout"), (7002, "spaced  out  ")]
    rows = {r.doc_id: r for r in exact_dedup.exact_duplicates(spark.createDataFrame(docs, DDL), salts=2).collect()}
    groups = {}
    for doc_id, text in docs:
        groups.setdefault((text or "").translate(SPACES), []).append((-len(text or ""), doc_id))
    assert len(rows) == len(docs)
    for content, members in groups.items():
        keep = min(members)[1]
        for _, doc_id in members:
            row = rows[doc_id]
            assert (row.keep_id, row.group_size, row.kept) == (keep, len(members), doc_id == keep)
            assert row.text_sha256 == hashlib.sha256(content.encode()).hexdigest()


def test_texts_with_one_digest_are_told_apart(monkeypatch):
    class Weak:
        def __init__(self, data):
            pass

        def digest(self):
            return b"same"

    monkeypatch.setattr(exact_dedup.hashlib, "sha256", Weak)
    batch = pa.RecordBatch.from_arrays([pa.array([1, 2, 3]), pa.array(["a b", "c", "ab"])], ["doc_id", "text"])
    merged = next(exact_dedup._merge_batches(iter([batch])))
    assert sorted(map(sorted, merged.column("members").to_pylist())) == [[1, 3], [2]]


def shingles(text):
    folded = "".join(c.lower() if c < "\x7f" else c for c in text or "").split()
    return {tuple(folded[i:i + 5]) for i in range(max(len(folded) - 4, 1))} if folded else set()


@pytest.mark.parametrize("reach", [near_dup.REACH, 1])
def test_near_duplicates(spark, monkeypatch, reach):
    monkeypatch.setattr(near_dup, "REACH", reach)
    docs = corpus(seed=5, size=200)
    rows = {r.doc_id: r for r in near_dup.near_duplicates(spark.createDataFrame(docs, DDL)).collect()}
    sets = {doc_id: shingles(text) for doc_id, text in docs}
    component = {doc_id: doc_id for doc_id in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                shared = len(sets[a] & sets[b])
                if shared and 100 * shared >= 85 * len(sets[a] | sets[b]) and component[b] < component[a]:
                    component[a], changed = component[b], True
    assert len(set(component.values())) < len(docs)
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in rows.items()} == {
        i: (len(sets[i]), c, i == c) for i, c in component.items()}


def test_links_of_crowded_regions_join_all_components(spark, monkeypatch):
    """Without any neighbour links, the join by rare shingles alone must find every component."""
    monkeypatch.setattr(near_dup, "REACH", 1)
    rnd = random.Random(1)
    docs = []
    for group in range(3):
        base = words(rnd, 300).split(" ")
        for i in range(12):
            text = base.copy()
            text[20 * i] = f"other{i}"
            docs.append((group * 100 + i, " ".join(text)))
    docs = spark.createDataFrame(docs, DDL)
    sets = docs.transform(near_dup.map_texts, near_dup._sets, near_dup.SETS)
    rows = near_dup.with_neighbours(sets, docs)
    none = spark.createDataFrame([], "id long, component long")
    links = near_dup.crowded_links(rows, none)
    found = near_dup.smallest_reachable(links).collect()
    assert {r.id: r.component for r in found} == {g * 100 + i: g * 100 for g in range(3) for i in range(12)}


def test_similar_documents_below_the_limit_do_not_meet(spark, monkeypatch):
    """Documents that share nine tenths of a template, and no more, give no pair to look at."""
    monkeypatch.setattr(near_dup, "REACH", 1)
    template = words(random.Random(2), 204).split(" ")
    own = [template[:180] + [f"own{i}x{k}" for k in range(24)] for i in range(60)]
    docs = spark.createDataFrame([(i, " ".join(text)) for i, text in enumerate(own)], DDL)
    sets = docs.transform(near_dup.map_texts, near_dup._sets, near_dup.SETS)
    rows = near_dup.with_neighbours(sets, docs)
    assert rows.count() == 60
    none = spark.createDataFrame([], "id long, component long")
    pairs = near_dup.crowded_pairs(rows, none, 85)
    assert pairs.isEmpty() and not near_dup.crowded_pairs(rows, none, 75).isEmpty()


def test_crowded_regions_of_every_order_are_compared(spark, monkeypatch):
    """Two near copies that share a short prefix only in one of the last orders are linked."""
    monkeypatch.setattr(near_dup, "REACH", 1)
    for i in range(2000):
        base = [f"word{i}-{k}" for k in range(70)]
        texts = [" ".join(base), " ".join([*base[:20], "other", *base[21:50], "other", *base[51:]])]
        sets = [s for words in near_dup.word_slices(pa.array(texts)) for s in near_dup.shingle_sets(words)]
        one, two = (near_dup.min_hashes(s).reshape(near_dup.ORDERS, -1)[:, :near_dup.SHARED] for s in sets)
        shared = np.flatnonzero((one == two).all(axis=1))
        if len(shared) and shared[0] >= near_dup.COMPARED:
            break
    assert len(shared) and shared[0] >= near_dup.COMPARED
    docs = spark.createDataFrame(list(enumerate(texts)), DDL)
    rows = near_dup.with_neighbours(docs.transform(near_dup.map_texts, near_dup._sets, near_dup.SETS), docs)
    links = near_dup.crowded_links(rows, spark.createDataFrame([], "id long, component long"), min_percent=70).collect()
    assert {frozenset(link) for link in links} == {frozenset((0, 1))}


def remaining(docs):
    """Doc id to (bytes, bytes removed, spans, digest of the rest), by a set of all windows."""
    seen, out = set(), {}
    for doc_id, text in sorted(docs):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for start in range(len(data) - 99):
            window = data[start:start + 100]
            if window in seen:
                gone[start:start + 100] = True
            seen.add(window)
        rest = np.frombuffer(data, np.uint8)[~gone].tobytes()
        spans = int((gone & ~np.append(False, gone[:-1])).sum()) if len(data) else 0
        out[doc_id] = (len(data), int(gone.sum()), spans, hashlib.sha256(rest).hexdigest())
    return out


def test_repeated_passages(spark):
    docs = corpus(seed=7)
    rows = repeats.remove_repeats(spark.createDataFrame(docs, DDL)).collect()
    assert {r[0]: tuple(r[1:]) for r in rows} == remaining(docs)


@pytest.mark.parametrize("symbols,seen", [(3000, 10**9), (3000, 500), (10**6, 500)])
def test_passages_under_a_crowded_anchor(monkeypatch, symbols, seen):
    monkeypatch.setattr(repeats, "INDEX_SYMBOLS", symbols)
    monkeypatch.setattr(repeats, "SEEN_WINDOWS", seen)
    rows = [(7, doc_id, 0, text.encode()) for doc_id, text in corpus(seed=9) if len((text or "").encode()) >= 100]
    types = [pa.int64()] * 3 + [pa.binary()]
    batches = [pa.RecordBatch.from_arrays([pa.array([r[i] for r in part], t) for i, t in enumerate(types)], list("abcd"))
               for part in (rows[:20], rows[20:21], rows[21:])]
    found = [row for out in repeats._search(iter(batches)) for row in zip(*(c.to_pylist() for c in out.columns))]
    marked = {(doc_id, start + i) for doc_id, start, n, value in found if value is None for i in range(n)}
    new = set()
    for doc_id, start, _, value in sorted(row for row in found if row[3] is not None):
        if value in new:
            marked.add((doc_id, start))
        new.add(value)
    seen_windows, expected = set(), set()
    for _, doc_id, _, data in rows:
        for start in range(len(data) - 99):
            if data[start:start + 100] in seen_windows:
                expected.add((doc_id, start))
            seen_windows.add(data[start:start + 100])
    assert marked == expected


def test_run_length_index_gives_every_long_match():
    rnd = random.Random(3)
    parts = [bytes(rnd.choice(b"ab\0") for _ in range(rnd.randint(100, 300))) for _ in range(5)] + [b"ab" * 90, b"x" * 220]
    for _ in range(20):
        texts = [b"".join(rnd.choice(parts)[rnd.randint(0, 40):] for _ in range(3)) for _ in range(rnd.randint(1, 9))]
        seen, expected = set(), []
        for text in texts:
            windows = [text[i:i + 100] for i in range(len(text) - 99)]
            expected.append([w in seen or seen.add(w) is not None for w in windows])
        assert [again.tolist() for again in repeats.repeated_windows(texts)] == expected
    index = repeats.RunLengthIndex([parts[0] + parts[1]] * 50)
    assert len(index.places) < index.size / 10      # copies add a run for their end, not for their text


def test_repeats_in_texts_longer_than_a_slice(spark):
    rnd = random.Random(4)
    long = " ".join(f"{rnd.getrandbits(40):x}" for _ in range(120_000))
    docs = [(1, long), (2, "short:" + long[600_000:600_400]), (3, long[:1_100_000])]
    rows = {r.doc_id: r for r in repeats.remove_repeats(spark.createDataFrame(docs, DDL)).collect()}
    assert [rows[i].n_removed for i in (1, 2, 3)] == [0, 400, 1_100_000]


@pytest.mark.parametrize("operator", [exact_dedup.exact_duplicates, near_dup.near_duplicates, repeats.remove_repeats])
def test_odd_tables(spark, operator):
    ddl = DDL + ", content string, key string, component string, parts int"
    odd = [(None, "no id at all", None, "k", None, 1), (1, None, "c", None, "x", None), (2, "twice", "a", "b", "c", 2),
           (2, "twice", "a", "b", "c", 2)]
    assert operator(spark.createDataFrame(odd, ddl)).count() == 4
    assert operator(spark.createDataFrame(odd[:3], ddl)).count() == 3
    assert operator(spark.createDataFrame([], ddl)).count() == 0
