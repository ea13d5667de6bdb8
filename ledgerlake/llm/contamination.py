"""Benchmark contamination: verbatim matches found in suffix arrays of the documents.

Each batch of documents gets a suffix array: the places of all its words, sorted by the
words that follow. Every window of a benchmark item is looked up there by binary
search, which gives all places where it occurs. Neighbouring windows of an item that
occur at neighbouring places make up one longer match.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.context import work_dir
from ledgerlake.llm.words import PUNCTUATION, Words, annotate, covered

WINDOW = 13
#: Bytes of benchmark text that are sent to the tasks at once; a larger benchmark takes several passes.
BLOCK_BYTES = 8 << 20


class SuffixArray:
    """Places of words, sorted by up to 16 words from there on; a text's end comes before any word."""

    def __init__(self, words: Words):
        n = len(words)
        self.hashes = np.append(words.hashes() | np.uint64(1), np.uint64(0))
        self.left = np.repeat(words.first[1:], words.counts) - np.arange(n)
        rank = np.unique(self.hashes[:-1], return_inverse=True)[1] + 1
        for step in (1, 2, 4, 8):
            after = np.zeros(n, np.int64)
            after[: n - step] = rank[step:]
            after[self.left <= step] = 0
            rank = np.unique(rank * (n + 1) + after, return_inverse=True)[1] + 1
            if n and rank.max() == n:
                break
        self.order = np.argsort(rank)

    def find(self, windows: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The range of the sorted places at which each window occurs."""
        return self._search(windows, sizes, False), self._search(windows, sizes, True)

    def _search(self, windows: np.ndarray, sizes: np.ndarray, after: bool) -> np.ndarray:
        low, high = np.zeros(len(windows), np.int64), np.full(len(windows), len(self.order))
        rows, steps = np.arange(len(windows)), np.arange(WINDOW)
        while (open_ := low < high).any():
            middle = (low + high) // 2
            place = self.order[np.minimum(middle, len(self.order) - 1)]
            inside = steps < np.minimum(self.left[place], WINDOW)[:, None]
            there = np.where(inside, self.hashes[np.minimum(place[:, None] + steps, len(self.hashes) - 1)], 0)
            differ = (there != windows) & (steps < sizes[:, None])
            first = differ.argmax(1)
            less = np.where(differ.any(1), there[rows, first] < windows[rows, first], after)
            low = np.where(open_ & less, middle + 1, low)
            high = np.where(open_ & ~less, middle, high)
        return low


def _windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Every window of the items as word hashes, its size, its item, and its first word's number."""
    words = Words(texts, PUNCTUATION, lower=True)
    hashes = np.concatenate([words.hashes() | np.uint64(1), np.zeros(WINDOW, np.uint64)])
    item = words.text_of()
    place = np.arange(len(words)) - words.first[item]
    starts = np.flatnonzero((place == 0) | (place + WINDOW <= words.counts[item]))
    sizes = np.minimum(words.counts[item[starts]], WINDOW)
    windows = hashes[starts[:, None] + np.arange(WINDOW)]
    windows[np.arange(WINDOW) >= sizes[:, None]] = 0
    return windows, sizes, item[starts], starts


def find_contamination(documents: DataFrame, benchmark: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Add what each document shares with a benchmark (item_id, text).

    Words are runs of letters, digits and non-ASCII characters; A-Z count as a-z. An
    item's windows are its runs of 13 words, or all its words if it has fewer. Adds
    n_words, n_hit (words inside an occurrence of a window), items (ids, as strings,
    of the items with such windows), longest_match (words of the longest verbatim
    match) and match_start (its first word). Null texts have no words; null items
    have no windows. `keep` names the input columns to return (default: all).
    """
    spark = documents.sparkSession
    names = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), "text").where("text is not null")
    size = names.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES) or 1
    schema = "n_words long, n_hit long, items array<string>, longest_match long, match_start long, _hit binary"
    out = documents.withColumns({"items": F.array().cast("array<string>"), "_hit": F.lit(None).cast("binary"), "longest_match": F.lit(0), "match_start": F.lit(0)})
    for block in range(blocks):
        rows = names.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        sent = spark.sparkContext.broadcast(([r.item for r in rows], [r.text for r in rows]))
        if block:
            work_dir(spark)
            out = out.checkpoint()
        state = ["items", "longest_match", "match_start", "_hit"]
        out = annotate(out, schema, lambda sent=sent: _marker(*sent.value), keep if block == blocks - 1 else None, use=state)
    return out.drop("_hit")


def _marker(items: list[str], texts: list[str]) -> Callable[[pa.RecordBatch], dict]:
    windows, sizes, item, number = _windows(pa.array(texts, pa.string()))

    def mark(batch: pa.RecordBatch) -> dict:
        words = Words(batch.column("text"), PUNCTUATION, lower=True)
        n = len(words)
        array = SuffixArray(words)
        low, high = array.find(windows, sizes) if n else (np.zeros(len(windows), np.int64),) * 2
        count = high - low
        which = np.repeat(np.arange(len(windows)), count)
        place = array.order[np.repeat(low, count) + np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count)]
        hit = covered(place, sizes[which], n)
        text = words.text_of()
        bits = []
        for i, before in enumerate(batch.column("_hit").to_pylist()):
            own = hit[words.first[i] : words.first[i + 1]]  # a view: hits of earlier passes are added to `hit`
            if before:
                own |= np.unpackbits(np.frombuffer(before, np.uint8), count=len(own)).astype(bool)
            bits.append(np.packbits(own).tobytes() if own.any() else None)
        found = [set(x or ()) for x in batch.column("items").to_pylist()]
        for pair in np.unique(text[place] * len(texts) + item[which]) if len(place) else ():
            found[pair // len(texts)].add(items[pair % len(texts)])
        longest, start = (np.array(batch.column(c).fill_null(0)).astype(np.int64) for c in ("longest_match", "match_start"))
        for size, at in zip(*_matches(place, number[which], sizes[which], item[which], text), strict=True):
            if size > longest[text[at]]:
                longest[text[at]], start[text[at]] = size, at - words.first[text[at]]
        return {
            "n_words": words.counts,
            "n_hit": words.count_words(hit),
            "items": [sorted(x) for x in found],
            "longest_match": longest,
            "match_start": start,
            "_hit": bits,
        }

    return mark


def _matches(place: np.ndarray, number: np.ndarray, size: np.ndarray, item: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join windows that follow each other in document and item: words of each match, and its first word."""
    order = np.lexsort((place, place - number))
    place, number, size, item = place[order], number[order], size[order], item[order]
    new = np.ones(len(place), bool)
    new[1:] = (np.diff(place) != 1) | (np.diff(number) != 1) | (item[1:] != item[:-1]) | (text[place[1:]] != text[place[:-1]])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(place)) - 1
    return place[last] - place[first] + size[last] if len(place) else first, place[first]
