"""Removal of passages that earlier documents already hold.

The suffixes of all texts (from each word to the text's end) are spread over the
cluster by their first words. How many words depends on the suffix: a prefix that too
many suffixes share is extended, from 1 word to 2, 4, 8 and 13. Each group of
prefixes fits in memory. Within it, suffixes are matched by a hash of their first 13
words, their path. No tree is built: only passages of that length count, and longer
ones are covered by their windows. Every document but the one with the smallest doc_id
learns which of its 13-word windows occur more than once.

Before suffixes travel, each batch of texts matches its own: a passage is sent
once a batch, however often it occurs there, so copies don't pile up in one group.
Words travel as hashes; two different passages are taken for one with a chance of
n^2 / 2^65 among n windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from ledgerlake.llm.words import Words, covered, inner_starts, mix, sequences, slices

WINDOW = 13
DEPTHS = (1, 2, 4, 8)
#: A prefix is extended if more than one in so many suffixes has it; the table of such prefixes is bounded by it.
SHARE = 1 << 14
#: Suffixes of a group, and bytes of text that are judged together.
SUFFIXES, TEXT_BYTES = 2_000_000, 32 << 20
_NO_ID = np.iinfo(np.int64).max
_PRIME = 2_147_483_647


def _frequent_prefixes(documents: DataFrame) -> tuple[dict[int, np.ndarray], int, int]:
    """The prefixes to extend, by their number of words, the number of suffixes, and the bytes of all texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = Words(batch.column("text"))
            hashes, starts = words.hashes(), inner_starts(words, WINDOW)
            depth, prefix, count = [-1, 0], [np.zeros(1, np.uint64)] * 2, [np.array([len(words.data)]), np.array([len(starts)])]
            limit = max(len(starts) // SHARE, 1)
            for d in DEPTHS:
                keys = sequences(hashes, d)[starts]
                found, inverse, n = np.unique(keys, return_inverse=True, return_counts=True)
                prefix.append(found[n > limit])
                count.append(n[n > limit])
                depth.append(d)
                starts = starts[(n > limit)[inverse]]
            sizes = [len(p) for p in prefix]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(depth, sizes)), pa.array(np.concatenate(prefix).view(np.int64)), pa.array(np.concatenate(count))],
                names=["depth", "prefix", "n"],
            )

    counts = documents.select("text").mapInArrow(run, "depth long, prefix long, n long").groupBy("depth", "prefix").agg(F.sum("n").alias("n"))
    counts = counts.checkpoint()
    totals = {r.depth: r.n for r in counts.where("depth <= 0").collect()}
    size, suffixes = totals.get(-1, 0), totals.get(0, 0)
    rows = counts.where((F.col("depth") > 0) & (F.col("n") > suffixes // SHARE)).collect()
    table = {d: np.sort(np.array([r.prefix for r in rows if r.depth == d], np.int64).view(np.uint64)) for d in DEPTHS}
    return table, suffixes, size


def _groups(hashes: np.ndarray, starts: np.ndarray, paths: np.ndarray, table: dict[int, np.ndarray], groups: int) -> np.ndarray:
    """The group of each suffix: by its shortest prefix that isn't frequent, or else by its whole path."""
    out, open_ = mix(paths), np.arange(len(starts))
    for depth in DEPTHS:
        keys = sequences(hashes, depth)[starts[open_]]
        frequent = np.isin(keys, table[depth])
        out[open_[~frequent]] = keys[~frequent]
        open_ = open_[frequent]
        if not len(open_):
            break
    return (out % np.uint64(groups)).astype(np.int64)


def _nodes(paths: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which suffixes share their path with a smaller id, and the first suffix with the smallest id of each path."""
    order = np.lexsort((ids, paths))
    sorted_paths, sorted_ids = paths[order], ids[order]
    new = np.ones(len(order), bool)
    new[1:] = sorted_paths[1:] != sorted_paths[:-1]
    least = sorted_ids[new][np.cumsum(new) - 1]
    return order[sorted_ids > least], order[new]


def _packed(group: np.ndarray, ids: np.ndarray, paths: np.ndarray, settled: bool) -> Iterator[dict]:
    """One row for each group: runs of equal ids, and the paths."""
    order = np.argsort(group, kind="stable")
    group, ids, paths = group[order], ids[order], paths[order]
    cuts = np.flatnonzero(np.diff(group)) + 1
    for i, j in zip([0, *cuts], [*cuts, len(group)], strict=True):
        if j > i:
            runs = np.concatenate([[0], np.flatnonzero(np.diff(ids[i:j])) + 1])
            sizes = np.diff(np.append(runs, j - i)).astype(np.int32)
            yield {"part": int(group[i]), "settled": settled, "ids": ids[i:j][runs].tobytes(), "sizes": sizes.tobytes(), "paths": paths[i:j].tobytes()}


_PACKED = pa.schema([("part", pa.int64()), ("settled", pa.bool_()), *((n, pa.binary()) for n in ("ids", "sizes", "paths"))])
_PACKED_SQL = "part long, settled boolean, ids binary, sizes binary, paths binary"


def _read(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The ids and paths of packed rows."""
    kinds = {"ids": np.int64, "sizes": np.int32, "paths": np.uint64}
    ids, sizes, paths = (np.frombuffer(b"".join(rows.column(n).to_pylist()), kind) for n, kind in kinds.items())
    return np.repeat(ids, sizes), paths


def _owner_part(ids: np.ndarray, groups: int) -> np.ndarray:
    """The part that a document's verdicts go to, as `_document_part` says it in SQL."""
    return ids % _PRIME % groups


def _document_part(groups: int) -> Column:
    return F.pmod(F.coalesce(F.col("doc_id").cast("long"), F.lit(int(_NO_ID))), F.lit(_PRIME)) % groups


def _repeated_windows(documents: DataFrame, table: dict[int, np.ndarray], groups: int) -> DataFrame:
    """The windows of each document that also start in one with a smaller id, packed by `_owner_part`."""

    def leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, most=4 << 20):  # copies in a batch are sent once
            words = Words(batch.column("text"))
            hashes, starts = words.hashes(), inner_starts(words, WINDOW)
            paths = sequences(hashes, WINDOW)[starts]
            ids = np.asarray(batch.column("doc_id").fill_null(_NO_ID))[words.text_of()[starts]]
            later, first = _nodes(paths, ids)
            first.sort()
            later.sort()
            group = _groups(hashes, starts[first], paths[first], table, groups)
            rows = [
                *_packed(group, ids[first], paths[first], False),
                *_packed(_owner_part(ids[later], groups), ids[later], paths[later], True),
            ]
            if rows:
                yield pa.RecordBatch.from_pylist(rows, _PACKED)

    def subtree(rows: pa.Table) -> pa.Table:
        settled = rows.column("settled")
        ids, paths = _read(rows.filter(pc.invert(settled)))
        later, _ = _nodes(paths, ids)
        later = later[np.argsort(ids[later], kind="stable")]
        found = pa.Table.from_pylist([*_packed(_owner_part(ids[later], groups), ids[later], paths[later], True)], _PACKED)
        return pa.concat_tables([found, rows.filter(settled).select(_PACKED.names).cast(_PACKED)])

    grown = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(leaves, _PACKED_SQL)
    return grown.groupBy("part").applyInArrow(subtree, _PACKED_SQL)


def remove_repeats(documents: DataFrame, keep_layout: bool = False) -> DataFrame:
    """Drop every word that lies in a 13-word window which also starts in a document with a smaller doc_id.

    All windows are judged on the texts as they come in. Adds n_words and n_removed,
    and puts the kept words, joined by one space, into kept_text (null if the text is
    null); input columns of these names are replaced. With `keep_layout`, kept_text is
    the text with each removed word and the white space after it cut out. Texts of fewer than 13 words stay
    whole. Documents without an id come after all others. Rows with the same doc_id
    never make each other's words go.
    """
    table, suffixes, size = _frequent_prefixes(documents)
    groups = max(suffixes // SUFFIXES + 1, size // TEXT_BYTES + 1, int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    found = _repeated_windows(documents, table, groups)
    taken = documents.drop("n_words", "n_removed", "kept_text").withColumn("_part", _document_part(groups))
    names = [c for c in taken.columns if c != "_part"]
    schema = taken.select(*names, *(F.lit(0).cast("long").alias(n) for n in ("n_words", "n_removed")), F.lit(None).cast("string").alias("kept_text")).schema

    def keep(texts: pa.Table, verdicts: pa.Table) -> pa.Table:
        owners, paths = _read(verdicts)
        gone = np.sort(paths ^ mix(owners.astype(np.uint64)))
        done = []
        for batch in slices(texts.to_batches()):
            words = Words(batch.column("text"))
            starts = inner_starts(words, WINDOW)
            ids = np.asarray(batch.column("doc_id").cast(pa.int64()).fill_null(_NO_ID)).astype(np.uint64)
            keys = sequences(words.hashes(), WINDOW)[starts] ^ mix(ids)[words.text_of()[starts]]
            removed = covered(starts[np.isin(keys, gone)], WINDOW, len(words))
            data, offsets = words.without(removed) if keep_layout else words.joined(~removed)
            kept = pa.LargeStringArray.from_buffers(batch.num_rows, pa.py_buffer(offsets.astype(np.int64).tobytes()), pa.py_buffer(bytes(data)))
            kept = pc.if_else(batch.column("text").is_valid(), kept.cast(pa.string()), None)
            columns = [*(batch.column(n) for n in names), pa.array(words.counts), pa.array(words.count_words(removed)), kept]
            done.append(pa.Table.from_arrays(columns, names=schema.names))
        return pa.concat_tables(done) if done else to_arrow_schema(schema).empty_table()

    return taken.groupBy("_part").cogroup(found.withColumnRenamed("part", "_part").groupBy("_part")).applyInArrow(keep, schema)
