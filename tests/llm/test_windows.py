"""Packing into windows: every token has one place, and little room is left."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from ledgerlake.llm import windows
from ledgerlake.llm.queries import tokenizer_definition
from ledgerlake.llm.tokens import ByteTokenizer

NAME = "byte_bpe_50k.json"
pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


def texts():
    """White space of all kinds, contractions and marks in random order, made up for the test."""
    pick = random.Random(9)
    parts = [*"ab cdé ß's't.,.,  \n\t12 \u0085  　漢字🙂-_\"“”", "<|endoftext|>", "don't", "  ", "'ll", " word", " word,"]
    return [None, "", " ", "\n\n", *("".join(pick.choices(parts, k=pick.choice((3, 20, 200)))) for _ in range(400)), "long text, " * 3000]


def test_byte_level_ids_equal_the_tokenizer():
    plain = Tokenizer.from_str(tokenizer_definition(NAME))
    expected = [[*plain.encode(t or "", add_special_tokens=False).ids, 7] for t in texts()]
    ids, first = ByteTokenizer(tokenizer_definition(NAME)).encode(pa.array(texts()), 7)
    assert [list(ids[i:j]) for i, j in zip(first[:-1], first[1:])] == expected


def best_fit_decreasing(counts, size):
    rooms = []
    for length in sorted(counts.elements(), reverse=True):
        fits = [r for r in rooms if r >= length]
        if fits:
            rooms.remove(min(fits))
        rooms.append((min(fits) if fits else size) - length)
    return sorted(rooms)


@pytest.mark.parametrize("size", [1, 7, 64, 300])
def test_plan_equals_best_fit_decreasing(size):
    pick = random.Random(size)
    for n in (0, 1, 30, 500):
        counts = Counter(pick.choices(range(1, size + 1), weights=[1 / k for k in range(1, size + 1)], k=n))
        plan = windows.plan_windows(counts, size)
        used = defaultdict(int)
        for length, count in counts.items():
            own = plan[plan[:, 0] == length]
            for k in range(count):
                _, rank, window, each, offset = own[own[:, 1] <= k][-1]
                assert offset + (k - rank) % each * length + length <= size
                used[window + (k - rank) // each] += length
        assert sorted(size - u for u in used.values()) == best_fit_decreasing(counts, size)


def test_every_token_has_one_place(spark):
    rows = [(i, t, "clash") for i, t in enumerate(texts())]
    rows += [rows[9], (None, "no id", None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, length string").repartition(5)
    pieces = windows.cut_windows(documents, tokenizer_definition(NAME), 64).checkpoint()
    got = windows.place_pieces(pieces, 64).collect()
    plain = Tokenizer.from_str(tokenizer_definition(NAME))
    expected = Counter()
    for i, text, _ in rows:
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        for at in range(0, len(ids), 64):
            piece = ids[at : at + 64]
            expected[i, at, len(piece), zlib.crc32(piece.tobytes()), len(ids)] += 1
    assert Counter((r.doc_id, r.start, r.length, r.ids_crc32, r.doc_tokens) for r in got) == expected
    places = defaultdict(list)
    for r in got:
        places[r.sequence_id].append((r.offset, r.length))
    for own in map(sorted, places.values()):
        assert [o for o, _ in own] == [sum(n for _, n in own[:k]) for k in range(len(own))] and sum(n for _, n in own) <= 64
    assert len(places) <= 1.02 * sum(r.length for r in got) / 64 + 1
    assert windows.place_pieces(pieces.limit(0), 64).count() == 0
