"""Importance resampling against plain Python on texts that are made up here."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

from ledgerlake.llm import importance


def features(text):
    lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return words, words + [f"{a} {b}" for a, b in zip(words, words[1:])]


def test_ranks_equal_plain_python(spark, monkeypatch):
    monkeypatch.setattr(importance, "_BLOCK", 64)  # texts are split in many blocks
    pick = random.Random(6)
    vocabulary = ["Die", "été", "cat-dog", "x1", "ÄB", "of", "the", "[a]", "na b"]
    texts = [" ".join(pick.choices(vocabulary, k=pick.choice((0, 1, 19, 25, 60)))) for _ in range(300)]
    rows = [(i, t) for i, t in enumerate([*texts, None, "", "?!", "the cat " * 5000])]
    rows += [rows[3], (None, texts[5] + " of" * 30)]
    target = ["of the cat", None, "the x1 of the x1"]

    def bucket(feature):
        return zlib.crc32(feature.encode()) % 50

    s, t = Counter(), Counter()
    for _, text in rows:
        s.update(map(bucket, features(text)[1]))
    for text in target:
        t.update(map(bucket, features(text)[1]))
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 50) / ((s[b] + 1) * (t.total() + 50)))) for b in range(50)]
    expected, able = [], []
    for i, text in rows:
        words, found = features(text)
        weight = sum(gain[bucket(f)] for f in found) // len(found) if found else 0
        score = None
        if i is not None:
            h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
            score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        expected.append([i, len(words), len(found), weight, score, None])
        if len(words) >= 20 and i is not None:
            able.append(expected[-1])
    for rank, row in enumerate(sorted(able, key=lambda r: (-r[4], r[0]))[: 25 * len(able) // 100]):
        row[5] = rank + 1
    documents = spark.createDataFrame([(i, text, 1, "mine") for i, text in rows], "doc_id long, text string, rank int, weight string")
    got = importance.resample(documents.repartition(3), spark.createDataFrame([(x,) for x in target], "text string"), buckets=50)
    assert got.columns == ["doc_id", "n_words", "n_features", "weight", "score", "rank"]
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, expected))


def test_nothing_to_draw(spark):
    nothing = spark.createDataFrame([], "doc_id long, text string")
    assert importance.resample(nothing, nothing).count() == 0
    few = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    assert [(r.n_features, r.rank) for r in importance.resample(few, nothing).collect()] == [(5, None)]
