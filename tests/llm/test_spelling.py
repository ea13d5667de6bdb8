"""Spelling variants against plain Python on words that are made up here."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from ledgerlake.llm import spelling


def one_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


@pytest.mark.parametrize("per_index", [10_000, 7])
def test_variants_equal_plain_python(spark, monkeypatch, per_index):
    monkeypatch.setattr(spelling, "WORDS_PER_INDEX", per_index)  # 7: several indexes for one group
    pick = random.Random(8)
    words = ["".join(pick.choices("abÀé", k=pick.randint(4, 9))) for _ in range(150)]
    words += ["letters" * 40, "letters" * 40 + "s", "aaaaaa", "aaaaaaa", "aaaaa", "Straße", "strasse", "Étage", "étage"]
    texts = [pick.choice(", \n-9").join(pick.choices(words, k=40)) for _ in range(120)]
    texts += [None, "", "12 .", texts[0], "zzzzz " * 3, "zzzzzz " * 9, "zzzzzzz " * 50, ("letters" * 40 + " ") * 30]
    counts = Counter()
    for text in texts:
        lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
        counts.update(w for w in re.findall("[A-Za-zÀ-ÿ]+", lower) if len(w) >= 5)
    counts = {w: n for w, n in counts.items() if n >= 3}
    near = {w: [v for v in counts if one_apart(v, w)] for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    form = {w: v if v and counts[v] >= 2 * counts[w] else None for w, v in best.items()}
    expected = []
    for w, n in counts.items():
        root = w
        while form[root]:
            root = form[root]
        expected.append((w, form[w], root, n, len(near[w]), counts.get(form[w])))
    documents = spark.createDataFrame([(None, t, "clash") for t in texts], "doc_id long, text string, word string").repartition(4)
    got = spelling.group_variants(documents)
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert sorted(map(tuple, got.collect())) == sorted(expected)
    assert any(r[1] != r[2] and r[1] for r in expected)


def test_no_words(spark):
    assert spelling.group_variants(spark.createDataFrame([(1, None)], "doc_id long, text string")).count() == 0
    assert spelling.group_variants(spark.createDataFrame([], "doc_id long, text string")).count() == 0
