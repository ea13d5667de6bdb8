"""Corpus operators against brute force on small texts that are made up here."""

from __future__ import annotations

import json
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerlake.llm import language, packing, quality, toxicity, training_order
from ledgerlake.llm.contamination import find_contamination
from ledgerlake.llm.near_duplicates import SHARED, _connected, _joined, near_duplicates
from ledgerlake.llm.repeated_passages import remove_repeats
from ledgerlake.llm.samples import even_sample
from ledgerlake.llm.shards import assign_shards
from ledgerlake.llm.url_rules import UrlIndex, _candidates, judge_urls

SCHEMA = "doc_id long, text string, lang string, n_words string, kept string"


def texts():
    """Random words, copies with changes, shared passages, nulls, blanks and one long text."""
    pick = random.Random(4)
    words = [f"{a}{b}" for a in ("ba", "dé", "ku", "lo", "mi") for b in ("ra", "so", "ti", "Xu", "n.")]
    out = [" ".join(pick.choices(words, k=pick.choice((3, 20, 80, 200)))) for _ in range(40)]
    out += [out[1], out[2], out[3].replace(" ", "\n "), out[4] + " more words here", out[5][: len(out[5]) // 2] + out[6]]
    return [*out, None, "", " \t\n", "one", "a " * 60, "a " * 60, " ".join(pick.choices(words, k=30_000))]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i * 3, t, "x", "clash", "clash") for i, t in enumerate(texts())]
    rows += [rows[1], (None, rows[2][1], None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).checkpoint()


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text):
    return (text or "").translate({c: c + 32 for c in range(65, 91)})


def test_repeated_passages_equal_brute_force(documents):
    rows = sorted(((r.doc_id, r.text) for r in documents.collect()), key=lambda r: (r[0] is None, r[0] or 0))
    seen, expected = {}, Counter()
    for i, text in rows:
        words, gone = split(text), set()
        for k in range(len(words) - 12):
            if seen.setdefault(tuple(words[k : k + 13]), i) != i:
                gone.update(range(k, k + 13))
        kept = None if text is None else " ".join(w for k, w in enumerate(words) if k not in gone)
        expected[i, len(words), len(gone), kept] += 1
    got = remove_repeats(documents).select("doc_id", "n_words", "n_removed", "kept_text").collect()
    assert Counter(map(tuple, got)) == expected


def test_near_duplicates_equal_brute_force(documents):
    sets = {}
    for r in documents.where("doc_id is not null").collect():
        w = split(lower(r.text))
        sets[r.doc_id] = {tuple(w[k : k + 5]) for k in range(max(len(w) - 4, 1))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[i]] == group[i] for i in group):
            break
    got = near_duplicates(documents).collect()
    assert len(got) == documents.count()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got if r.doc_id is not None} == {i: (len(sets[i]), group[i]) for i in sets}


def test_near_duplicates_in_small_blocks_equal_brute_force(documents, monkeypatch):
    monkeypatch.setattr("ledgerlake.llm.near_duplicates.TEXTS_PER_BLOCK", 2)
    monkeypatch.setattr("ledgerlake.llm.near_duplicates.SHINGLES_PER_BLOCK", 50)
    monkeypatch.setattr("ledgerlake.llm.near_duplicates.SHARED", 0)
    test_near_duplicates_equal_brute_force(documents)


@pytest.mark.parametrize("family", [300, 200])
def test_rows_of_a_large_group_grow_with_its_members(spark, family):
    """A family of equal values and single others, all in one group and in blocks of ten."""
    rows = [(7, i, 1, i if i >= family else -1) for i in range(300)]
    members = spark.createDataFrame(rows, "key long, doc_id long, size long, value long").checkpoint()
    sent = []

    def content(dealt):
        sent.append(dealt.select(F.sum(F.size("pieces"))).first()[0])
        return dealt

    def equal(table, start, end):
        values = np.asarray(table.column("value").combine_chunks())[start:end]
        a, b = np.nonzero(values[:, None] == values)
        yield start + a, start + b

    found = {r.node: r.component for r in _connected(members, "key", 10, content, equal).collect()}
    assert found == dict.fromkeys(range(family), 0)
    assert sent[0] <= 300 + 2 * SHARED * 30 and (family < 300 or sent[1:] == [None])


def smallest_reached(n, links):
    """The smallest member that each of n reaches, by passing labels on until nothing changes."""
    label, before = list(range(n)), None
    while label != before:
        before = list(label)
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return label


def test_joined_keeps_every_link():
    pick = random.Random(8)
    chain = [1, 3, 5, 2, 6, 4, 0]
    graphs = [(7, list(zip(chain, chain[1:])))]
    graphs += [(n, [(pick.randrange(n), pick.randrange(n)) for _ in range(n * 9 // 10)]) for n in [5, 12, 40, 300] * 50]
    for n, links in graphs:
        at_once, in_parts = np.arange(n), np.arange(n)
        a, b = np.array(links).T
        _joined(at_once, a, b)
        for k in range(0, len(a), 7):
            _joined(in_parts, a[k : k + 7], b[k : k + 7])
        assert list(at_once) == list(in_parts) == smallest_reached(n, links)


def test_near_duplicates_follow_a_chain(spark):
    """Seven revisions of one text, made up for the test: each is similar only to its neighbours in the chain."""
    words = [f"w{k}" for k in range(400)]
    rows = [(i, " ".join(words[25 * k : 25 * k + 200])) for k, i in enumerate([1, 3, 5, 2, 6, 4, 0])]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.component_id for r in got} == {0} and [r.doc_id for r in got if r.kept] == [0]


def test_near_duplicate_stage_keeps_texts_without_an_id_of_their_own(spark):
    a, b, c = (" ".join(f"{x}{k}" for k in range(50)) for x in "abc")
    unique = [(1, a), (2, a + " more"), (3, b), (3, b), (4, None), (None, a), (None, a), (None, c), (None, None)]
    shared = [(5, c), (5, a + " end"), (5, "other words"), (5, "other words")]
    kept = [(1, a), (3, b), (4, None), (None, a), (None, a), (None, c), (None, None)]
    for rows, expected in ((unique, kept), (unique + shared, [*kept, (5, c), (5, "other words")])):
        docs = spark.createDataFrame(rows, "doc_id long, text string")
        got = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
        assert Counter(map(tuple, got)) == Counter(expected)


def test_contamination_equals_brute_force(spark, documents, monkeypatch):
    monkeypatch.setattr("ledgerlake.llm.contamination.BLOCK_BYTES", 300)  # several passes
    items = [(1, texts()[7][:150]), (2, "One"), (3, None), (4, "?!"), (5, texts()[-1][500:900]), (5, "never seen words")]
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
    windows = defaultdict(set)
    for i, text in items:
        w = words(text)
        size = min(13, len(w))
        for k in range(len(w) - size + 1 if size else 0):
            windows[tuple(w[k : k + size])].add(str(i))
    expected = Counter()
    for r in documents.collect():
        w, hit, found = words(r.text), set(), set()
        for size in {len(x) for x in windows}:
            for k in range(len(w) - size + 1):
                if ids := windows.get(tuple(w[k : k + size])):
                    hit.update(range(k, k + size))
                    found |= ids
        expected[r.doc_id, len(w), len(hit), tuple(sorted(found))] += 1
    got = find_contamination(documents, spark.createDataFrame(items, "item_id long, text string"), ["doc_id"]).collect()
    assert Counter((r.doc_id, r.n_words, r.n_hit, tuple(r["items"])) for r in got) == expected


def test_url_rules(spark):
    urls = [None, "", "no scheme", "https://Shop.Example.com/en/a?b", "http://www.example.com/en/", "http://example.com", "x://a.net/es/#c", "x://net/fr", "x://xnet/fr/"]
    index = UrlIndex.build([("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "net/fr/")])
    got = judge_urls(spark.createDataFrame([(u, "clash") for u in urls], "url string, rule string").coalesce(1), index).collect()
    assert [r.rule for r in got] == [None, None, None, "example.com/en/", "www.example.com/en/", None, "net/es/", None, None]
    assert [r.verdict for r in got].count("block") == 2 and got[3].host == "shop.example.com" and got[3].path == "/en/a"
    assert judge_urls(spark.createDataFrame([("x://a.b/",)], "url string"), UrlIndex.build([])).first().verdict == "allow"


def test_a_long_host_has_few_candidates():
    host = "a." * 20_000 + "example.com"
    assert list(_candidates(host, "/x", (1,), 12)) == ["example.com/", "com/"]
    assert list(_candidates("b.example.com", "/x", (1,), 99)) == ["b.example.com/", "example.com/", "com/"]


def test_samples_stay_bounded(spark):
    """Labels of many documents, made up for the test: the share to draw is far below one in a million."""
    labelled = spark.range(3_000_000).selectExpr("id as doc_id", "1 as label")
    assert 150 < even_sample(labelled, "label", 300).count() < 450
    assert even_sample(labelled, "label", 1).count() < 8


def test_shards_grow_only_into_the_new_one(spark):
    documents = spark.range(5000).selectExpr("id as doc_id", "if(id % 7 = 0, null, 'é') as text")
    small = {r.doc_id: r for r in assign_shards(documents, 9).collect()}
    large = {r.doc_id: r for r in assign_shards(documents, 10).collect()}
    assert all(small[i].grown_shard == large[i].shard and large[i].shard in (small[i].shard, 9) for i in small)
    slots = defaultdict(list)
    for r in small.values():
        slots[r.shard].append(r.slot)
    assert len(slots) == 9 and all(sorted(s) == list(range(len(s))) and 400 < len(s) < 720 for s in slots.values())
    assert small[0]["size"] == 1 and small[1]["size"] == 3


def test_patterns_hold_every_item_and_fit():
    pick = random.Random(1)
    for size in (7, 40, 300):
        counts = Counter(pick.choices(range(1, size + 1), k=400))
        packed, used = Counter(), 0
        for times, pattern in packing.plan_patterns(counts, size):
            assert times > 0 and sum(pattern) <= size
            used += times
            for length in pattern:
                packed[length] += times
        least = -(-sum(n * c for n, c in counts.items()) // size)
        assert packed == counts and used <= 1.06 * least + 3


@pytest.mark.parametrize("total", [1, 2, 5, 1000, 4097])
def test_permutation_is_one_to_one(total):
    slots = training_order.permute(np.arange(total), total, 11)
    assert sorted(slots) == list(range(total))
    assert total < 1000 or (slots != np.arange(total)).mean() > 0.9


def word_tokenizer_definition():
    """A tokenizer with two letters and a comma as its words, made up for the test."""
    vocabulary = {x: i for i, x in enumerate(["?", "a", "b", ",", "of", "the"])}
    return json.dumps({
        "version": "1.0", "truncation": None, "padding": None, "added_tokens": [], "normalizer": {"type": "Lowercase"},
        "pre_tokenizer": {"type": "Whitespace"}, "post_processor": None, "decoder": None,
        "model": {"type": "WordLevel", "vocab": vocabulary, "unk_token": "?"},
    })


def test_tokens_survive_the_training_order(spark, tmp_path):
    rows = [(i, "a b, " * (i % 9)) for i in range(60)] + [(60, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string").repartition(3).checkpoint()
    sequences = training_order.cut_sequences(documents, word_tokenizer_definition(), 16, end=5)
    out = training_order.write_training_order(sequences, str(tmp_path / "order"), 3, 8).collect()
    assert sorted(r.slot for r in out) == list(range(len(out))) and all(r.shard == r.slot // 8 and len(r.tokens) == 32 for r in out)
    tokens = Counter(t for r in out for t in np.frombuffer(r.tokens, "<u2")[: r.length])
    repeats = sum(i % 9 for i in range(60))
    assert tokens == {1: repeats, 2: repeats, 3: repeats, 5: 61}
    assert {i for r in out for i in r.doc_ids} == set(range(61))
    later = training_order.read_from(spark, str(tmp_path / "order"), 10, 8)
    assert later.count() == len(out) - 10
    assert [r.slot for r in later.collect()] == list(range(10, len(out)))
    pieces = packing.cut_pieces(documents, word_tokenizer_definition(), 16, 5).drop("ids").checkpoint()
    places = defaultdict(list)
    for r in packing.pack(pieces, 16).collect():
        places[r.sequence_id].append((r.offset, r.length))
    for own in places.values():
        own.sort()
        assert [o for o, _ in own] == [sum(n for _, n in own[:k]) for k in range(len(own))] and sum(n for _, n in own) <= 16
    assert packing.pack(pieces.limit(0), 16).count() == 0


def test_models_on_held_out_documents(spark, documents):
    pick = random.Random(2)
    kinds = {"p": "ka lo mu ti ra so".split(), "q": "esch unter wald icht ober".split()}
    rows, labels = [], []
    for i in range(600):
        lang = "pq"[i % 2]
        words = pick.choices(kinds[lang], k=120) + [f"w{pick.random():.6f}"] * 1 + [f"{pick.random():.4f}" for _ in range(80)]
        if bad := i % 5 == 0:
            words += ["vilewordy", "nastything"] * 4
        pick.shuffle(words)
        rows.append((i, " ".join(words), lang))
        labels.append((i, 1, int(bad)))
    corpus = spark.createDataFrame(rows, "doc_id long, text string, lang string").checkpoint()
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    found = language.predict(corpus, language.fit(corpus)).collect()
    assert np.mean([r.lang == r.lang_pred for r in found]) > 0.98
    scored = toxicity.score(corpus, toxicity.fit(corpus, marks), ["doc_id"]).collect()
    assert np.mean([r.predicted == (r.doc_id % 5 == 0) for r in scored]) > 0.95
    judged = quality.judge(corpus, quality.fit(corpus, marks)).collect()
    assert np.mean([r.kept for r in judged]) > 0.97
    odd = language.predict(documents, language.fit(corpus)).where("text is null or text = ''").collect()
    assert {(r.lang_pred, r.score) for r in odd} == {("und", 0.0)}
    nothing = corpus.limit(0)
    assert toxicity.score(documents, toxicity.fit(nothing, marks)).where("predicted = 1").count() == 0
    assert language.predict(nothing, language.fit(nothing)).count() == 0
    assert quality.judge(documents, quality.fit(nothing, marks)).count() == documents.count()


def test_quality_rejects_what_no_good_document_has(spark):
    """The texts with symbols are made up for the test; no good document has a symbol."""
    pick = random.Random(3)
    rows, labels = [], []
    for i in range(800):
        words = ["".join(pick.choices("abcdefgh", k=pick.randint(2, 9))) for _ in range(pick.randint(80, 200))]
        if bad := i % 8 == 0:
            words = [w + pick.choice(["", "#", "$%"]) for w in words]
        rows.append((i, " ".join(words)))
        labels.append((i, int(not bad)))
    corpus = spark.createDataFrame(rows, "doc_id long, text string").checkpoint()
    marks = spark.createDataFrame(labels, "doc_id long, quality int")
    judged = quality.judge(corpus, quality.fit(corpus, marks.where("doc_id < 400"))).where("doc_id >= 400 and not base_failed").collect()
    assert np.mean([r.kept for r in judged if r.doc_id % 8 == 0]) < 0.05
    assert np.mean([r.kept for r in judged if r.doc_id % 8]) > 0.97


def test_rule_statistics():
    text = "a b c a b c\nx # é\nx # é\n\n\nlast"
    found, _ = quality.statistics(pa.array([text, None, ""]))
    assert {k: list(v) for k, v in found.items()} == {
        "n_words": [13, 0, 0], "word_chars": [16, 0, 0], "n_symbols": [2, 0, 0], "n_dup_lines": [1, 0, 0], "n_repeat_words": [12, 0, 0],
    }


def test_empty_tables(documents):
    nothing = documents.limit(0)
    assert remove_repeats(nothing).count() == near_duplicates(nothing).count() == assign_shards(nothing, 4).count() == 0
    assert find_contamination(documents, nothing.select(F.col("doc_id").alias("item_id"), "text")).where("n_hit > 0").count() == 0
