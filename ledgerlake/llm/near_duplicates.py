"""Near-duplicate documents by a Hamming join of MinHash signatures.

Two texts are near duplicates if their sets of five-word sequences overlap by three
quarters. Each set gets a signature of 24 minima of 32 bits. The signature is split
into 8 chunks of 3, and a chunk may hold one error: two signatures that differ in at
most 15 places agree in two places of some chunk, and so share one of 24 keys. Texts
under three quarters overlap differ in 6 places on average and in more than 15 with
a chance of 2 in 100,000.

Signatures that share a key and lie within that distance form candidate groups. The
full sets of a group are then compared exactly. Texts with equal sets are compared
once, as a class.

Large groups are cut into blocks. At first each block is compared within itself and
with a few members that all blocks get, which is enough to connect a family of copies.
Then only what is still apart from the group's largest family is compared with the
other blocks. So the rows sent for n copies of one text grow with n, not with its
square, and no link is missed. Only enough links to connect a block's texts leave it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.context import work_dir
from ledgerlake.llm.graphs import components
from ledgerlake.llm.words import Words, annotate, inner_starts, mix, sequences, slices

SHINGLE = 5
SIMILARITY = 75  # percent
CHUNKS, PLACES = 8, 3
DISTANCE = 2 * CHUNKS - 1
#: Texts of a key group that are compared in one piece, and sequences of a candidate group.
TEXTS_PER_BLOCK, SHINGLES_PER_BLOCK = 1024, 1_000_000
#: About so many members of a large group are compared with all of its blocks at first.
SHARED = 32

_SIZE = CHUNKS * PLACES
_RANDOM = np.random.Generator(np.random.PCG64(5)).integers(0, 2**63, (2, _SIZE), np.uint64)


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct word sequences as sorted hashes, text by text, and where each text's begin.

    A-Z count as a-z. A text of fewer than five words has its whole sequence as the only one.
    """
    words = Words(texts, lower=True)
    hashes = words.hashes()
    starts = inner_starts(words, SHINGLE)
    short = np.flatnonzero((words.counts > 0) & (words.counts < SHINGLE))
    whole = np.full(len(short), np.uint64(1))
    for k in range(SHINGLE - 1):
        there = words.counts[short] > k
        whole[there] = mix(whole[there] * np.uint64(0x9E3779B97F4A7C15) + hashes[words.first[short[there]] + k])
    keys = np.concatenate([sequences(hashes, SHINGLE)[starts], whole])
    text = np.concatenate([words.text_of()[starts], short])
    order = np.lexsort((keys, text))
    keys, text = keys[order], text[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (text[1:] != text[:-1])
    return keys[new], np.searchsorted(text[new], np.arange(len(texts) + 1))


def sketch(documents: DataFrame) -> DataFrame:
    """The size, a fingerprint and the MinHash signature of each document's set."""

    def prepare() -> Callable[[pa.RecordBatch], dict]:
        def compute(batch: pa.RecordBatch) -> dict:
            keys, first = shingles(batch.column("text"))
            some = np.diff(first) > 0
            begin = first[:-1][some]
            signature = np.zeros((batch.num_rows, _SIZE), np.uint32)
            prints = np.zeros((2, batch.num_rows), np.uint64)
            if len(begin):
                for k in range(_SIZE):
                    signature[some, k] = np.minimum.reduceat(mix(keys ^ _RANDOM[0, k]), begin) >> np.uint64(32)
                for k in range(2):
                    prints[k, some] = np.add.reduceat(mix(keys + _RANDOM[1, k]), begin)
            return {
                "n_shingles": np.diff(first),
                "print_a": prints[0].view(np.int64),
                "print_b": prints[1].view(np.int64),
                "signature": [row.tobytes() for row in signature],
            }

        return compute

    return annotate(documents, "n_shingles long, print_a long, print_b long, signature binary", prepare, ["doc_id"])


def _keys(signature: Column) -> Column:
    """The 24 keys of a signature: each chunk without one of its places."""
    keys = []
    for chunk in range(CHUNKS):
        for left_out in range(PLACES):
            places = [chunk * PLACES + p for p in range(PLACES) if p != left_out]
            keys.append(F.xxhash64(F.lit(chunk * PLACES + left_out), *(F.substring(signature, 4 * p + 1, 4) for p in places)))
    return F.array(*keys)


def _first_pieces(members: DataFrame, totals: DataFrame, group: str) -> DataFrame:
    """Deal the groups in `totals` (group, n, blocks) into blocks: adds `pieces`, the blocks a member is compared in."""
    own = F.pmod(F.xxhash64("doc_id", F.lit("block")), F.col("blocks"))
    shared = F.pmod(F.xxhash64("doc_id", F.lit("shared")), F.col("n")) < SHARED
    every = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    return members.join(totals, group).withColumn("pieces", F.when(shared, every).otherwise(F.array(own))).drop("n", "blocks")


def _further_pieces(members: DataFrame, links: DataFrame, group: str, most: int) -> DataFrame:
    """Deal anew the groups that `links` leave in several families: members with the same smallest link.

    The largest family's blocks meet those of all other members, but not each other.
    """
    smallest = links.groupBy(group, F.col("a").alias("doc_id")).agg(F.min("b").alias("family"))
    members = members.join(smallest, [group, "doc_id"], "left").withColumn("family", F.coalesce("family", "doc_id"))
    sizes = members.groupBy(group, "family").agg(F.sum("size").alias("size"))
    largest = F.max(F.struct("size", "family"))
    totals = sizes.groupBy(group).agg(
        largest["family"].alias("largest"),
        F.ceil(largest["size"] / most).alias("together"),
        F.ceil((F.sum("size") - largest["size"]) / most).alias("apart"),
    )
    inside, number = F.col("family") == F.col("largest"), F.xxhash64("doc_id", F.lit("block"))
    blocks = F.col("together") + F.col("apart")
    own = F.when(inside, F.col("apart") + F.pmod(number, F.col("together"))).otherwise(F.pmod(number, F.col("apart")))
    others = F.sequence(F.lit(0).cast("long"), F.when(inside, F.col("apart")).otherwise(blocks) - 1)
    pieces = F.transform(others, lambda other: F.least("own", other) * blocks + F.greatest("own", other))
    placed = members.join(totals.where("apart > 0"), group).withColumn("own", own).withColumn("pieces", pieces)
    return placed.drop("family", "largest", "together", "apart", "own")


def _runs(batches: Iterator[pa.RecordBatch], group: str) -> Iterator[pa.Table]:
    """The sorted rows again, cut only between pieces, many small pieces at a time."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        waiting.append(batch)
        table = pa.Table.from_batches(waiting)
        names, pieces = (np.asarray(table.column(c).combine_chunks()) for c in (group, "piece"))
        ends = np.flatnonzero((names[1:] != names[:-1]) | (pieces[1:] != pieces[:-1]))
        if len(ends):
            yield table.slice(0, ends[-1] + 1).combine_chunks()
            waiting = table.slice(ends[-1] + 1).to_batches()
    if waiting:
        yield pa.Table.from_batches(waiting).combine_chunks()


def _joined(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give linked members the smallest label that their group reaches, in place.

    Only roots (members that are their own label) get new labels. Members under one
    root thus stay together, and links between them can be dropped.
    """
    while len(a):
        root_a, root_b = label[a], label[b]
        least = np.minimum(root_a, root_b)
        np.minimum.at(label, root_a, least)
        np.minimum.at(label, root_b, least)
        while (label[label] != label).any():
            label[:] = label[label]
        open_links = label[a] != label[b]
        a, b = a[open_links], b[open_links]


def _links(members: DataFrame, group: str, compare: Callable) -> DataFrame:
    """Compare the members of each piece; return links (group, a, b) that connect what belongs together.

    Members of several pieces come first in each, so that others are linked to them.
    `compare(table, start, end)` yields the linked rows of a piece as two arrays.
    """
    dealt = members.withColumn("others", -F.size("pieces")).withColumn("piece", F.explode("pieces")).drop("pieces")
    dealt = dealt.repartition(group, "piece").sortWithinPartitions(group, "piece", "others", "doc_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _runs(batches, group):
            names, numbers, ids = (np.asarray(table.column(c).combine_chunks()) for c in (group, "piece", "doc_id"))
            cuts = np.flatnonzero((names[1:] != names[:-1]) | (numbers[1:] != numbers[:-1])) + 1
            label = np.arange(len(ids))
            for start, end in zip([0, *cuts], [*cuts, len(ids)], strict=True):
                if end - start > 1:
                    for a, b in compare(table, start, end):
                        _joined(label, a, b)
            linked = np.flatnonzero(label != np.arange(len(ids)))
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (names[linked], ids[linked], ids[label[linked]])], names=[group, "a", "b"])

    return dealt.mapInArrow(run, f"{group} long, a long, b long")


def _connected(members: DataFrame, group: str, most: int, content: Callable[[DataFrame], DataFrame], compare: Callable) -> DataFrame:
    """The smallest member that links reach from each linked one: node, component.

    `members` has the group, doc_id and size. `content` adds to members what `compare`
    needs and keeps their group, doc_id and pieces.
    """
    totals = members.groupBy(group).agg(F.count("*").alias("n"), F.ceil(F.sum("size") / most).alias("blocks")).where("n > 1").checkpoint()
    links = _links(content(_first_pieces(members, totals, group)), group, compare)
    large = totals.where("blocks > 1").select(group)
    if not large.isEmpty():
        links = links.checkpoint()
        further = _further_pieces(members.join(large, group), links, group, most)
        links = links.union(_links(content(further), group, compare))
    return components(links.select("a", "b"))


def _near_signatures(table: pa.Table, start: int, end: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows whose signatures differ in at most DISTANCE places."""
    column = table.column("signature").slice(start, end - start).combine_chunks()
    rows = np.frombuffer(b"".join(column.to_pylist()), np.uint32).reshape(-1, _SIZE)
    for at in range(0, len(rows) - 1, 256):
        block = rows[at : at + 256]
        differ = np.zeros((len(block), len(rows) - at), np.uint8)
        for k in range(_SIZE):
            differ += block[:, k, None] != rows[None, at:, k]
        a, b = np.nonzero(differ <= DISTANCE)
        yield start + at + a, start + at + b


def _similar_sets(table: pa.Table, start: int, end: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows whose full sets overlap by SIMILARITY percent, from exact counts of common members."""
    column = table.column("shingles").slice(start, end - start).combine_chunks()
    sets = [np.frombuffer(x, np.uint64) for x in column.to_pylist()]
    size = np.array([len(s) for s in sets])
    keys, row = np.concatenate(sets), np.repeat(np.arange(len(sets)), size)
    order = np.argsort(keys, kind="stable")
    keys, row = keys[order], row[order]
    new = np.concatenate([[True], keys[1:] != keys[:-1]])
    number = np.cumsum(new) - 1
    shared = np.bincount(number) > 1
    place = np.cumsum(shared) - 1
    use = shared[number]
    row, number = row[use], place[number[use]]
    for at in range(0, len(sets), 512):
        common = np.zeros((min(512, len(sets) - at), len(sets)), np.float32)
        for low in range(0, int(shared.sum()), 4096):
            i, j = np.searchsorted(number, [low, low + 4096])
            holds = np.zeros((len(sets), 4096), np.float32)
            holds[row[i:j], number[i:j] - low] = 1
            common += holds[at : at + 512] @ holds.T
        common = common.astype(np.int64)
        union = size[at : at + 512, None] + size[None] - common
        a, b = np.nonzero(100 * common >= SIMILARITY * union)
        yield start + at + a, start + b


def _with_sets(documents: DataFrame) -> DataFrame:
    """The full set of each text, in place of the text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            keys, first = shingles(batch.column("text"))
            sets = [keys[i:j].tobytes() for i, j in zip(first[:-1], first[1:], strict=True)]
            names = ["cluster", "doc_id", "pieces"]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), pa.array(sets, pa.binary())], names=[*names, "shingles"])

    schema = "cluster long, doc_id long, pieces array<long>, shingles binary"
    return documents.select("cluster", "doc_id", "pieces", "text").mapInArrow(run, schema)


def near_duplicates(documents: DataFrame) -> DataFrame:
    """Group documents by links of near duplicates.

    Returns doc_id, n_shingles, component_id (the smallest doc_id that links reach)
    and kept (true for that document). Texts without words are linked with nothing.
    Documents without an id are left out of links and are kept. Repeated rows come
    back repeated; different texts under one id count as that one document.
    """
    work_dir(documents.sparkSession)
    sketches = sketch(documents).checkpoint()
    prints = ["n_shingles", "print_a", "print_b"]
    some = sketches.where("n_shingles > 0 and doc_id is not null")
    classes = some.groupBy(*prints).agg(F.min("doc_id").alias("first_id"), F.min("signature").alias("signature"))
    keyed = classes.select(F.explode(_keys(F.col("signature"))).alias("key"), F.col("first_id").alias("doc_id"), F.lit(1).alias("size"))
    # Most keys belong to one text alone, so signatures join only what is left to compare.
    signatures = classes.select(F.col("first_id").alias("doc_id"), "signature")
    near = _connected(keyed, "key", TEXTS_PER_BLOCK, lambda members: members.join(signatures, "doc_id"), _near_signatures)
    sizes = classes.groupBy(F.col("first_id").alias("doc_id")).agg(F.sum("n_shingles").alias("size"))
    clusters = near.select(F.col("node").alias("doc_id"), F.col("component").alias("cluster")).join(sizes, "doc_id")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    similar = _connected(clusters, "cluster", SHINGLES_PER_BLOCK, lambda members: _with_sets(texts.join(members, "doc_id")), _similar_sets)
    same = some.select("doc_id", *prints).join(classes.select(*prints, "first_id"), prints).select("doc_id", "first_id")
    joined = similar.select(F.col("node").alias("first_id"), "component")
    found = same.join(joined, "first_id", "left").groupBy("doc_id").agg(F.min(F.coalesce("component", "first_id")).alias("component"))
    return (
        sketches.join(found, "doc_id", "left")
        .withColumn("component_id", F.coalesce("component", "doc_id"))
        .select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("component_id") == F.col("doc_id"), F.lit(True)).alias("kept"))
    )
