"""Packing of documents into windows of tokens, best fit first, longest pieces first.

A document longer than a window is first cut into full windows; what is left of it, and
every shorter document, stays whole and goes into the open window with the least room that
is enough. A segment tree over all possible amounts of room finds that window. Pieces of
one length are alike, so the plan is made for numbers of pieces, at most one for each
length, whatever the size of the corpus; each piece then takes its place by its number.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.numbering import number_rows
from ledgerlake.llm.tokens import byte_tokenizer
from ledgerlake.llm.words import slices


class RoomTree:
    """A segment tree over amounts of room: which of them some open window has."""

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.open = [False] * (2 * self.leaves)

    def mark(self, room: int, is_open: bool) -> None:
        node = room + self.leaves
        self.open[node] = is_open
        while node > 1:
            node //= 2
            self.open[node] = self.open[2 * node] or self.open[2 * node + 1]

    def least(self, length: int) -> int | None:
        """The least amount of room that holds `length` tokens; None if no open window does."""
        node = length + self.leaves
        while not self.open[node]:
            while node & 1:  # nothing greater under this parent
                node //= 2
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not self.open[2 * node])
        return node - self.leaves


def plan_windows(counts: dict[int, int], size: int) -> np.ndarray:
    """Where pieces go, given how many there are of each length.

    One row for pieces that go alike: their length, the number of the first of them
    among all of that length, the first window, how many of them are next to each other
    in a window, and the offset of the first there.
    """
    tree, windows, used, places = RoomTree(size), {}, 0, []
    for length in sorted(counts, reverse=True):
        placed, left = 0, counts[length]
        while left:
            room = tree.least(length)
            if room is None:
                room, first, number = size, used, -(-left // (size // length))
                used += number
            else:
                first, number = windows[room].pop()
                tree.mark(room, bool(windows[room]))
            each = room // length
            full = min(number, left // each)
            if not full:  # the last pieces of this length fill only a part of one window
                each, full = left, 1
            places.append((length, placed, first, each, size - room))
            for rest, start, some in ((room - each * length, first, full), (room, first + full, number - full)):
                if some and rest:
                    windows.setdefault(rest, []).append((start, some))
                    tree.mark(rest, True)
            placed += each * full
            left -= each * full
    return np.array(sorted(places), np.int64).reshape(-1, 5)


def cut_windows(documents: DataFrame, tokenizer: str, size: int, end: int = 0) -> DataFrame:
    """Cut each document's token ids, with `end` after them, into full windows and a rest.

    `tokenizer` is a byte-level tokenizer's definition (JSON). Returns doc_id, start, length,
    ids_crc32 (of little-endian unsigned 32-bit ids) and doc_tokens. A null text counts as
    empty: its only token is `end`.
    """
    sent = documents.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_tokenizer(sent.value)
        for batch in slices(batches):
            ids, first = encoder.encode(batch.column("text"), end)
            ids, total = ids.astype("<u4"), np.diff(first)
            pieces = -(-total // size)
            text = np.repeat(np.arange(len(total)), pieces)
            start = size * (np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces))
            length = np.minimum(total[text] - start, size)
            crc = [zlib.crc32(ids[i : i + n]) for i, n in zip(first[text] + start, length, strict=True)]
            columns = [batch.column("doc_id").take(pa.array(text)), *(pa.array(x, pa.int64()) for x in (start, length, crc, total[text]))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, schema)


def place_pieces(pieces: DataFrame, size: int) -> DataFrame:
    """Give every piece (doc_id, start, length) its window, sequence_id, and its offset there.

    `pieces` is read several times, so it should be a stored table or a checkpoint. Pieces
    of repeated rows are placed as often as they occur. An empty table gives an empty one.
    """
    counts = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}
    length, rank, window, each, offset = plan_windows(counts, size).T
    firsts = (length << 44) + rank
    numbered = number_rows(pieces, "length", ["doc_id", "start"], "_rank")
    kept = pieces.columns
    schema = numbered.select(*kept, F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, tokens = np.asarray(batch.column("_rank")), np.asarray(batch.column("length"))
            at = np.searchsorted(firsts, (tokens << 44) + own, "right") - 1
            nth = own - rank[at]
            added = [pa.array(window[at] + nth // each[at]), pa.array(offset[at] + nth % each[at] * tokens)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *added], names=schema.names)

    return numbered.mapInArrow(run, schema)
