"""Words of whole text columns as numpy arrays.

An Arrow string column is one byte buffer plus offsets. The functions here find
the words of all its texts at once and give each a 64-bit hash, so tasks work on
arrays of numbers instead of millions of Python strings. Every function covers
whole texts; a caller bounds memory by the batches it passes (see `slices`).

Hashes are the same in every process and on every machine. They identify words
and word sequences up to a chance of about n^2 / 2^65 among n distinct ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: Bytes that end a word: the space and \t \n \v \f \r.
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: Bytes that end a word made of letters, digits and all non-ASCII characters.
PUNCTUATION = np.ones(256, bool)
PUNCTUATION[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32

_BASE = 0x9E3779B97F4A7C15
_BYTE = np.random.Generator(np.random.PCG64(20)).integers(0, 2**64, 256, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_STEP = 1 << 11


def _tables(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Two short tables: base^i for i < _STEP, and base^(_STEP * k) up to `size`; products give every power modulo 2^64."""
    out = []
    for factor, n in ((base, _STEP), (pow(base, _STEP, 2**64), size // _STEP + 1)):
        steps = np.full(n, factor, np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


class Words:
    """The words of a batch of texts.

    `first[d]:first[d + 1]` are the words of text d; word w covers the bytes
    `start[w]:end[w]` of `data`. Null and blank texts have no words.
    """

    def __init__(self, texts: pa.Array, breaks: np.ndarray = SPACE, lower: bool = False):
        texts = texts.cast(pa.large_string()).fill_null("")
        _, offsets, data = texts.buffers()
        self.offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
        low, high = int(self.offsets[0]), int(self.offsets[-1])
        self.offsets = self.offsets - low
        self.data = np.frombuffer(data, np.uint8, high - low, low) if high > low else np.zeros(0, np.uint8)
        if lower:
            self.data = _LOWER[self.data]
        inside = np.zeros(len(self.data) + 2, bool)
        inside[1:-1] = ~breaks[self.data]
        edge = self.offsets[:-1][np.diff(self.offsets) > 0]
        before, after = inside[:-2].copy(), inside[2:].copy()
        before[edge] = False
        after[edge[1:] - 1] = False
        self.start = np.flatnonzero(inside[1:-1] & ~before)
        self.end = np.flatnonzero(inside[1:-1] & ~after) + 1
        self.first = np.searchsorted(self.start, self.offsets)
        self.counts = np.diff(self.first)
        self._sums: np.ndarray | None = None

    def __len__(self) -> int:
        return len(self.start)

    def spans(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """One 64-bit hash for the bytes of each span."""
        if not len(start):
            return np.zeros(0, np.uint64)
        if self._sums is None:
            low, high = _tables(_BASE, len(self.data))
            self._sums = np.zeros(len(self.data) + 1, np.uint64)
            inner = self._sums[1:]
            np.take(_BYTE, self.data, out=inner, mode="clip")
            inner *= np.multiply.outer(high, low).reshape(-1)[: len(inner)]
            np.cumsum(inner, out=inner)
        total = self._sums[end] - self._sums[start]
        low, high = _tables(pow(_BASE, -1, 2**64), len(self.data))
        total *= low[start % _STEP]
        total *= high[start // _STEP]
        total += (end - start).astype(np.uint64)
        return mix(total)

    def hashes(self) -> np.ndarray:
        """One 64-bit hash for each word."""
        return self.spans(self.start, self.end)

    def count_bytes(self, marked: np.ndarray) -> np.ndarray:
        """The marked bytes of each text."""
        return np.diff(np.concatenate([[0], np.cumsum(marked, dtype=np.int64)])[self.offsets])

    def count_words(self, marked: np.ndarray) -> np.ndarray:
        """The marked words of each text."""
        return np.diff(np.concatenate([[0], np.cumsum(marked, dtype=np.int64)])[self.first])

    def text_of(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def joined(self, keep: np.ndarray) -> tuple[memoryview, np.ndarray]:
        """The words marked in `keep`, one space between the words of a text: bytes and each text's offsets."""
        word, start, end = np.flatnonzero(keep), self.start[keep], self.end[keep]
        if not len(word):
            return memoryview(b""), np.zeros(len(self.offsets), np.int64)
        change = np.zeros(len(self.data) + 1, np.int8)
        change[start] += 1
        change[end] -= 1  # words never share an end, and a word that starts there has been added
        take = np.cumsum(change[:-1], dtype=np.int8).astype(bool)
        data = self.data.copy()
        text = np.searchsorted(self.first, word, "right")
        gap = end[:-1][text[:-1] == text[1:]]
        take[gap], data[gap] = True, 0x20
        offsets = np.concatenate([[0], np.cumsum(take)])[self.offsets]
        return memoryview(data[take]), offsets

    def without(self, gone: np.ndarray) -> tuple[memoryview, np.ndarray]:
        """The texts less the words marked in `gone` and the white space after each: bytes and each text's offsets."""
        stop = np.append(self.start[1:], len(self.data))
        stop[self.first[1:][self.counts > 0] - 1] = self.offsets[1:][self.counts > 0]
        change = np.zeros(len(self.data) + 1, np.int8)
        change[self.start[gone]] += 1
        change[stop[gone]] -= 1  # spans never share an end, and a span that starts there has been added
        take = np.cumsum(change[:-1], dtype=np.int8) == 0
        return memoryview(self.data[take]), np.concatenate([[0], np.cumsum(take)])[self.offsets]


def sequences(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for every run of `size` consecutive words; run i starts at word i."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = hashes[:n].copy()
    for k in range(1, size):
        out *= np.uint64(_BASE)
        out += hashes[k : k + n]
    return mix(out)


def inner_starts(words: Words, size: int) -> np.ndarray:
    """First words of the runs of `size` words that lie within one text."""
    last = np.repeat(words.first[1:], words.counts)
    return np.flatnonzero(np.arange(len(words)) + size <= last)


def covered(starts: np.ndarray, sizes: np.ndarray | int, n: int) -> np.ndarray:
    """Which of n words lie in a run that begins at `starts` and has `sizes` words."""
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, starts, 1)
    np.subtract.at(change, starts + sizes, 1)
    return np.cumsum(change[:-1]) > 0


def repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    out = np.zeros(len(keys), bool)
    out[order[1:][same]] = True
    out[order[:-1][same]] = True
    return out


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", most: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most `most` bytes of text, or one longer text."""
    for batch in batches:
        sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0)).astype(np.int64)
        at, room = 0, most
        for i, size in enumerate(sizes):
            if size > room and i > at:
                yield batch.slice(at, i - at)
                at, room = i, most
            room -= size
        if at < batch.num_rows:
            yield batch.slice(at)


def _column(values: object, kind: pa.DataType) -> pa.Array:
    return values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, kind)


def annotate(
    frame: DataFrame,
    schema: str,
    prepare: Callable[[], Callable[[pa.RecordBatch], dict]],
    keep: Iterable[str] | None = None,
    use: Iterable[str] = (),
) -> DataFrame:
    """Add columns that are computed from whole texts, a few megabytes at a time.

    `prepare` runs once in each task and returns the function that gives a
    batch's new columns. `keep` names the input columns to return (default: all
    but those in `use`, which only the function reads); input columns with the name
    of a new one are replaced.
    """
    added = StructType.fromDDL(schema)
    new = {name.lower() for name in added.fieldNames()}
    kept = [f for f in frame.schema if f.name.lower() not in new and (f.name not in use if keep is None else f.name in keep)]
    read = list(dict.fromkeys([*(f.name for f in kept), "doc_id", "text", *use]))
    types = to_arrow_schema(added)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = prepare()
        for batch in slices(batches):
            columns = compute(batch)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(f.name) for f in kept), *(_column(columns[t.name], t.type) for t in types)],
                names=[*(f.name for f in kept), *types.names],
            )

    return frame.select(*read).mapInArrow(run, StructType([*kept, *added]))
