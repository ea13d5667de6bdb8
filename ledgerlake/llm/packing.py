"""Packing of documents into training sequences of a fixed number of tokens.

How documents share sequences depends on their lengths alone, and there are at most as
many lengths as tokens in a sequence. So a small table of counts is packed: first
Martello and Toth's reduction fixes sets of lengths that no other choice can beat,
then best fit takes the rest, longest first. The result is a list of patterns with the
number of sequences for each. Documents are numbered within their length and take the
places of that length in turn.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.numbering import number_rows
from ledgerlake.llm.tokens import word_tokenizer
from ledgerlake.llm.words import slices


def cut_pieces(documents: DataFrame, tokenizer: str, size: int, end: int = 0) -> DataFrame:
    """Token ids of each document, with `end` after them, cut where it has more than `size`.

    `tokenizer` is the definition (JSON). Returns doc_id, piece, start, length, ids
    (little-endian unsigned 32-bit) and their CRC-32. A null text counts as empty: one
    piece that holds `end` alone.
    """
    sent = documents.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_tokenizer(sent.value)
        for batch in slices(batches):
            ids, first = encoder.encode(batch.column("text"), end)
            total = np.diff(first)
            pieces = -(-total // size)
            text = np.repeat(np.arange(len(total)), pieces)
            piece = np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = piece * size
            length = np.minimum(total[text] - start, size)
            at = first[text] + start
            content = [ids[i : i + n].astype("<u4").tobytes() for i, n in zip(at, length, strict=True)]
            columns = [batch.column("doc_id").take(pa.array(text)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length)]
            columns += [pa.array(content, pa.binary()), pa.array([zlib.crc32(x) for x in content], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "piece", "start", "length", "ids", "ids_crc32"])

    schema = "doc_id long, piece int, start long, length long, ids binary, ids_crc32 long"
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def plan_patterns(counts: dict[int, int], size: int) -> list[tuple[int, list[int]]]:
    """Pack counts[n] items of each length n into sequences of `size`: (sequences, lengths in each)."""
    left = np.zeros(size + 1, np.int64)
    for length, count in counts.items():
        left[length] = count
    return [*_reduce(left, size), *_best_fit(left, size)]


def _reduce(left: np.ndarray, size: int) -> list[tuple[int, list[int]]]:
    """Fix the longest item with its best partner wherever that beats every other set, and take both from `left`."""
    fixed = []
    for length in range(size, 0, -1):
        while left[length]:
            room = size - length
            left[length] -= 1  # one is in the sequence
            there = np.flatnonzero(left[: room + 1])
            partner = int(there[-1]) if len(there) else 0
            small = np.repeat(there[:3], np.minimum(left[there[:3]], 3))[:3] if len(there) else there
            pair_fits = len(small) > 1 and small[:2].sum() <= room
            if pair_fits and partner < room:
                # two or more others also fit: the partner beats them only if it is as long as they are together
                triple_fits = len(small) > 2 and small.sum() <= room
                if triple_fits or _best_pair(there, left, room) > partner:
                    left[length] += 1
                    break
            left[length] += 1
            if not partner:
                times = int(left[length])
                left[length] = 0
                fixed.append((times, [length]))
                continue
            times = int(left[length] // 2 if partner == length else min(left[length], left[partner]))
            left[length] -= times
            left[partner] -= times
            fixed.append((times, [length, partner]))
    return fixed


def _best_pair(there: np.ndarray, left: np.ndarray, room: int) -> int:
    """The greatest sum of two items that fits."""
    other = np.searchsorted(there, room - there, "right") - 1
    own = np.arange(len(there))
    other = np.where((other == own) & (left[there] < 2), other - 1, other)
    sums = there + there[np.maximum(other, 0)]
    return int(sums[other >= 0].max(initial=0, where=sums[other >= 0] <= room))


def _best_fit(left: np.ndarray, size: int) -> list[tuple[int, list[int]]]:
    """Best fit, longest first; equal sequences are kept together with their number."""
    open_: dict[int, list[tuple[int, list[int]]]] = {size: []}
    for length in range(size, 0, -1):
        count = int(left[length])
        while count:
            room = min((r for r, groups in open_.items() if groups and r >= length), default=size)
            times, pattern = open_[room].pop() if open_[room] else (count, [])
            each = min(room // length, count)
            used = min(times, count // each)
            if times > used and pattern:
                open_[room].append((times - used, pattern))
            open_.setdefault(room - each * length, []).append((used, pattern + [length] * each))
            count -= used * each
        left[length] = 0
    return [group for groups in open_.values() for group in groups]


def pack(pieces: DataFrame, size: int) -> DataFrame:
    """Give every piece (doc_id, piece, length) a sequence_id and its offset there.

    No sequence holds more than `size` tokens, and offsets have no gaps. `pieces` is
    read several times, so it should be a stored table or a checkpoint. An empty
    table gives an empty one.
    """
    counts = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}
    taken = dict.fromkeys(counts, 0)
    places, sequence = [], 0
    for times, pattern in plan_patterns(counts, size):
        offset = 0
        for length in pattern:
            places.append((length, taken[length], sequence, offset))
            taken[length] += times
            offset += length
        sequence += times
    length, rank, base, offset = np.array(sorted(places), np.int64).reshape(-1, 4).T
    starts = (length << 44) + rank
    numbered = number_rows(pieces, "length", ["doc_id", "piece"], "_rank")
    kept = pieces.columns
    schema = numbered.select(*kept, F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = np.asarray(batch.column("_rank"))
            at = np.searchsorted(starts, (np.asarray(batch.column("length")) << 44) + own, "right") - 1
            added = [pa.array(base[at] + own - rank[at]), pa.array(offset[at])]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *added], names=schema.names)

    return numbered.mapInArrow(run, schema)
