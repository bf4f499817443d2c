"""Quality, packing, mixing, URLs, archives and scores, on rows made up for the tests."""

import random
import re
import zlib
from collections import Counter
from math import isclose, log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from aerolith.llm import language_model, mixing, packing, quality, toxicity, url_filter, warc
from tests.llm.test_dedup import DDL, corpus


def best_fit_by_search(lengths, capacity):
    """Room left in each sequence, by looking through all open sequences for every piece."""
    room = []
    for length in sorted(lengths, reverse=True):
        fitting = [i for i, r in enumerate(room) if r >= length]
        if fitting:
            room[min(fitting, key=room.__getitem__)] -= length
        else:
            room.append(capacity - length)
    return room


def test_packing_places_every_token_once(spark):
    from tokenizers import Tokenizer

    path = packing.default_tokenizer()
    reference = Tokenizer.from_file(path)
    docs = corpus(size=60) + [(8000, "It's <|endoftext|> a TEST, don't　STOP! ½ café İΣ 12.5%"), (8001, "word " * 700)]
    packed = packing.pack_documents(spark.createDataFrame(docs, DDL), path, capacity=256, with_ids=True)
    rows = packed.collect()
    expected = {i: [*reference.encode(t or "", add_special_tokens=False).ids, 1] for i, t in docs}
    whole = {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(whole.get(r.doc_id, [])) and r.length == len(r.ids) <= 256
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        whole[r.doc_id] = whole.get(r.doc_id, []) + r.ids
    assert whole == expected
    filled = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 256 and len(filled) == len(best_fit_by_search([r.length for r in rows], 256))
    assert {r.sequence_id: len(r.ids) for r in packing.sequences(packed).collect()} == filled


def test_quality_counts(spark):
    word = re.compile(r"[^\x20\x09-\x0D]+")
    docs = corpus(size=60) + [(8000, "é# $5\nsame line\n\nsame line\nsame line \n a b c a b c")]
    rows = quality.judge_quality(spark.createDataFrame(docs, DDL), spark.createDataFrame([], "doc_id long")).collect()
    assert len(rows) == len(docs)
    for r in rows:
        text = dict(docs)[r.doc_id] or ""
        found = word.findall(text)
        threes = [tuple(found[i:i + 3]) for i in range(len(found) - 2)]
        often = Counter(threes)
        repeated = {i + k for i, t in enumerate(threes) if often[t] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if word.search(line)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(found), sum(map(len, found)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(found) < 50 or 100 * len(repeated) > 50 * len(found))


def test_text_unlike_trusted_text_is_rejected(spark):
    rnd = random.Random(1)
    good = [" ".join(rnd.choice(["river", "stone", "walks", "under", "green"]) + rnd.choice("abcdefg") for _ in range(80))
            for _ in range(60)]
    docs = list(enumerate(good)) + [(100 + i, t.upper().replace(" ", "!!| ")) for i, t in enumerate(good[:30])]
    df = spark.createDataFrame([(*d, "x") for d in docs], DDL + ", kept string")
    trusted = spark.createDataFrame([(i,) for i in range(20)], "doc_id long")
    kept = {r.doc_id for r in quality.judge_quality(df, trusted).where("kept").collect()}
    assert kept == set(range(60))
    good_rows = quality.good_documents(df, trusted)
    assert good_rows.columns == df.columns and {r.doc_id for r in good_rows.collect()} == kept


def test_budgets_go_to_siblings_first(spark):
    leaves = spark.createDataFrame(
        [("a", "en", "s1", 10), ("a", "en", "s2", 1000), ("b", "en", "s3", 1000), ("b", "de", "s4", 1000)],
        "domain string, lang string, source string, supply long")
    budgets = {r.source: r.budget for r in mixing.leaf_budgets(leaves, {"domain": {"a": 1.0, "b": 1.0}}, 400 / 3010, 1).collect()}
    assert {k: round(v) for k, v in budgets.items()} == {"s1": 10, "s2": 190, "s3": 100, "s4": 100}


def test_mixing_draws_whole_passes_and_a_prefix(spark):
    docs = [(i, "w " * (i % 7), "en" if i % 3 else None, f"src{i % 4}", i) for i in range(400)]
    df = spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, tokens int")
    rows = sorted(mixing.mix_sources(df, share=0.9, max_epochs=2).collect())
    assert max(Counter((r.doc_id, r.epoch) for r in rows).values()) == 1
    total = sum(i % 7 + 1 for i in range(400))
    assert 0.8 * total < sum(r.tokens for r in rows) <= 0.9 * total + 1
    assert rows == sorted(mixing.mix_sources(df, share=0.9, max_epochs=2).collect())
    assert mixing.mix_sources(df.limit(0)).count() == 0


def test_a_long_document_does_not_end_a_pass(spark):
    docs = [(i, "w " * (500 if i == 0 else 1), "en", "one") for i in range(250)]
    df = spark.createDataFrame(docs, DDL + ", lang string, source string")
    for seed in range(3):
        rows = mixing.mix_sources(df, share=0.4, max_epochs=1, seed=seed).collect()
        assert len({r.doc_id for r in rows}) == len(rows) and 398 <= sum(r.tokens for r in rows) <= 400


def test_urls(spark):
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow")]
    pages = spark.createDataFrame(
        [(1, "http://A.Example.NET/en/1?x=http://b.net/"), (2, "https://a.net"), (3, "https://a.net/x"), (4, None),
         (5, "no scheme"), (6, "http://www.Bad.org/p/?utm_source=f#top"), (7, "http://bad.org/P"), (8, "http://bad.org/p?id=2")],
        "page_id long, url string")
    listed = spark.createDataFrame([("https://bad.org/p",), (None,), ("https://bad.org/p/",)], "url string")
    rows = {r.page_id: tuple(r[1:]) for r in url_filter.judge_urls(pages, listed, rules).collect()}
    assert rows == {
        1: ("a.example.net", "/en/1", "example.net/en/", "allow"), 2: ("a.net", "", None, "allow"),
        3: ("a.net", "/x", "net/", "block"), 4: ("", "", None, "allow"), 5: ("", "", None, "allow"),
        6: ("www.bad.org", "/p/", None, "block"), 7: ("bad.org", "/P", None, "allow"), 8: ("bad.org", "/p", None, "allow")}


def test_bloom_filter_passes_every_listed_url(spark):
    listed = spark.range(5000).select(F.concat(F.lit("h/"), "id").alias("listed_url"))
    blocks = url_filter.bloom_blocks(listed, 1000)
    others = spark.range(5000, 10000).select(F.concat(F.lit("h/"), "id").alias("listed_url"))
    bits = url_filter._bits(F.col("listed_url"))
    hits = [d.join(blocks, url_filter._block(F.col("listed_url"), 1000) == F.col("block")).where(
        F.col("mask").bitwiseAND(bits) == bits).count() for d in (listed, others)]
    assert hits[0] == 5000 and hits[1] < 500


def test_archives_round_trip(spark, scratch):
    big = "<p>ñ</p>" * 300
    pages = [(i, f"http://h/{i}", f"<html>{i}{'x' * i}</html>") for i in range(50)]
    pages += [(60, "http://h/a b\r\n", big), (61, None, big), (62, "u", big), (70, "u", None), (71, "u", ""), (None, "u", "<p>")]
    path = str(scratch / "archives")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    rows = {r.page_id: r for r in warc.read_archives(spark, path).collect()}
    assert len(rows) == len(pages)
    for page_id, _, html in pages:
        r = rows[page_id]
        payload = (html or "").encode()
        if page_id in (60, 61):
            assert (r.record_type, r.refers_to, r.payload) == ("revisit", 62, None)
        else:
            assert (r.record_type, r.refers_to, bytes(r.payload)) == ("response", None, payload)
        assert r.payload_bytes == len(payload)
    assert rows[60].payload_digest == rows[62].payload_digest


def test_language_model(spark):
    rnd = random.Random(2)
    kinds = [[f"{w}{e}" for w in "abcdefgh"] for e in ("ung", "eau")]
    docs = [(i, " ".join(rnd.choice(kinds[i % 2]) for _ in range(40)), i % 5 == 0) for i in range(300)]
    docs += [(900, None, True), (901, "Aung never-seen", True)]
    rows = {r.doc_id: r for r in language_model.score_texts(
        spark.createDataFrame(docs, DDL + ", held_out boolean").withColumn("lang", F.lit(None).cast("string"))).collect()}
    counts = Counter(w for _, t, held in docs if not held for w in [*t.split(), None])
    n = counts.total()
    for doc_id, text, _ in docs:
        tokens = [*(text or "").lower().split(), None]
        r = rows[doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(t in counts for t in tokens), n)
        assert isclose(r.base_score, sum(log10((counts[t] + 1) / (n + len(counts) + 1)) for t in tokens), rel_tol=1e-9)
    held = [rows[i] for i, _, h in docs if h and i < 900]
    assert sum(r.score for r in held) > 0.9 * sum(r.base_score for r in held)


def test_toxicity_of_unseen_forms(spark):
    rnd = random.Random(4)
    plain = [f"word{i}" for i in range(200)]

    def text(toxic):
        words = [rnd.choice(plain) for _ in range(60)]
        if toxic:
            words[rnd.randrange(60)] = "zorgle" + rnd.choice("abcdefghijk")     # an insult made up for the test
        return " ".join(words)

    docs = [(i, text(i % 8 == 0), i % 4 == 1 or i % 16 == 8) for i in range(800)] + [(900, None, True), (901, "", False)]
    labels = spark.createDataFrame([(i, int(i % 8 == 0)) for i in range(800)] + [(901, None)], "doc_id long, toxic int")
    rows = toxicity.score_toxicity(spark.createDataFrame(docs, DDL + ", held_out boolean").withColumn("lang", F.lit(None).cast("string")), labels).collect()
    held = [r for r in rows if r.held_out and r.doc_id < 900]
    assert all(r.predicted == (r.doc_id % 8 == 0) for r in held) and len(rows) == 802
    assert toxicity.score_toxicity(spark.createDataFrame([], DDL + ", held_out boolean, lang string"), labels).count() == 0


def test_toxicity_of_words_with_few_examples(spark):
    """A language with three toxic examples among many of another language still counts."""
    rnd = random.Random(6)

    def text(language, insult):     # words and insults are made up for the test
        return " ".join([f"{language}{rnd.randrange(100)}" for _ in range(30)] + [insult] * bool(insult))

    docs = [(i, text("one", "zorgle" if i % 8 == 0 else ""), False) for i in range(800)]
    docs += [(1000 + i, text("two", "blarfus" if i < 6 else ""), i % 2 == 1) for i in range(60)]
    labels = spark.createDataFrame([(i, int("zorgle" in t or "blarfus" in t)) for i, t, _ in docs], "doc_id long, toxic int")
    rows = toxicity.score_toxicity(spark.createDataFrame(docs, DDL + ", held_out boolean").withColumn("lang", F.lit(None).cast("string")), labels)
    scores = {r.doc_id: r.score for r in rows.where("held_out").collect()}
    toxic = {1001, 1003, 1005}
    assert min(scores[i] for i in toxic) > max(s for i, s in scores.items() if i not in toxic)


@pytest.mark.parametrize("block,opened", [(4, 1), (64, 2), (1000, 1)])
def test_nearest_examples_equal_a_full_search(monkeypatch, block, opened):
    monkeypatch.setattr(toxicity, "BLOCK", block)
    monkeypatch.setattr(toxicity, "OPENED", opened)
    generator = np.random.default_rng(0)
    vectors = []
    for i in range(500):
        features = np.sort(generator.choice(40, generator.integers(1, 6), replace=False))
        weights = generator.random(len(features))
        vectors.append((i, features, weights / np.sqrt((weights**2).sum())))
    index = toxicity.ExampleIndex(vectors, np.zeros(500, int), np.arange(500), 40)
    dense = np.zeros((500, 40))
    for i, features, weights in vectors:
        dense[i, features] = weights.astype(np.float32)
    for _, features, weights in vectors[:60]:
        at, found = index.nearest(features, weights)
        cosines = (dense[:, features] @ weights).round(6)
        best = np.lexsort((np.arange(500), -cosines))[:15]
        assert index.ids[at].tolist() == best[cosines[best] > 0].tolist() and np.allclose(found, cosines[best][:len(found)])


def test_votes_become_rates_that_never_fall():
    votes, toxic = np.array([0.1, 0.1, 0.2, 0.3, 0.4, 0.5]), np.array([0, 0, 1, 0, 1, 1])
    at, rates = toxicity.rising_rates(votes, toxic, 0.5)
    assert at.tolist() == [0.1, 0.1, 0.2, 0.3, 0.4, 0.5] and np.allclose(rates, [1 / 6, 1 / 6, 0.5, 0.5, 2.5 / 3, 2.5 / 3])


def test_examples_are_shared_out_among_languages(spark):
    rows = [(i, "many" if i % 20 else None if i % 3 else "few") for i in range(6000)]
    chosen = toxicity.choose_examples(spark.createDataFrame(rows, "doc_id long, lang string"), 1000)
    ids = {r.doc_id for r in chosen.collect()}
    assert {i for i in range(0, 6000, 20)} <= ids and 900 < len(ids) < 1100


def test_pipeline(spark, data_dir, monkeypatch):
    """Every piece of a document is packed once for each time that the document was drawn."""
    import corpus_pipeline

    drawn = Counter()

    def packing(spark, docs, sf_dir):
        drawn.update(r.doc_id for r in docs.select("doc_id").collect())
        return corpus_pipeline.packing(spark, docs, sf_dir)

    monkeypatch.setattr(corpus_pipeline, "STAGES", [*corpus_pipeline.STAGES[:-1], ("packing", packing)])
    packed = corpus_pipeline.run(spark, str(data_dir / "odd")).collect()
    pieces = Counter((r.doc_id, r.piece) for r in packed)
    assert {i for i, _ in pieces} == set(drawn) and all(n == drawn[i] for (i, _), n in pieces.items())
    assert len({(r.sequence_id, r.offset) for r in packed}) == len(packed) > 300


def test_a_cluster_needs_a_shared_folder(monkeypatch):
    from types import SimpleNamespace

    from aerolith.llm import storage

    monkeypatch.setattr(storage, "shared_dir", lambda spark: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        storage.shared_path(SimpleNamespace(sparkContext=SimpleNamespace(master="spark://host:7077")), "table")
