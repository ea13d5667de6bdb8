"""What caused each ledger event: its parent, its top event, and the events below it."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UPDATE = ("update_id", "migration_id")
COLUMNS = (
    "update_id string, migration_id bigint, event_id string, choice string, parent_event_id string, depth int, "
    "top_event_id string, top_choice string, top_acting_parties array<string>, n_descendants bigint"
)


def event_ancestry(events: DataFrame) -> DataFrame:
    """Every event with its parent, depth, top event and number of descendants.

    An event's parent is the other event of its update that lists it as a child; of
    several, the one with the least event_id. Where parents run in a loop there is no
    top event, so depth and the top columns are NULL.

    An update was one row of the feed, so all its events fit in one task. Events are
    dealt by update and solved for many updates at a time.
    """
    rows = events.select(*UPDATE, "event_id", "choice", "acting_parties", "child_event_ids")
    return rows.repartition(*UPDATE).sortWithinPartitions(*UPDATE, "event_id").mapInArrow(_solve, COLUMNS)


def _whole_updates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The sorted rows again, cut only between updates."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if waiting and batch.num_rows:
            same = [pc.equal(batch.column(c), waiting[-1].column(c)[-1]) for c in UPDATE]
            more = int(pc.sum(pc.and_(*same)).as_py() or 0)  # rows are sorted, so these come first
            waiting.append(batch.slice(0, more))
            if more == batch.num_rows:
                continue
            yield pa.Table.from_batches(waiting).combine_chunks()
            batch, waiting = batch.slice(more), []
        if batch.num_rows:
            waiting.append(batch)
    if waiting:
        yield pa.Table.from_batches(waiting).combine_chunks()


def _parents(rows: pa.Table) -> np.ndarray:
    """The row of each event's parent, or -1."""
    n = rows.num_rows
    children = rows.column("child_event_ids").combine_chunks()
    parent = np.asarray(pc.list_parent_indices(children)).astype(np.int64)
    prefix = pc.binary_join_element_wise(rows.column("update_id"), rows.column("migration_id").cast(pa.string()), "\n")
    own = pc.binary_join_element_wise(prefix, rows.column("event_id"), "\n")
    listed = pc.binary_join_element_wise(prefix.take(pa.array(parent)), pc.list_flatten(children), "\n")
    child = np.asarray(pc.fill_null(pc.index_in(listed, value_set=own.combine_chunks()), -1)).astype(np.int64)
    real = (child >= 0) & (child != parent)
    least = np.full(n, n)
    np.minimum.at(least, child[real], parent[real])  # rows are in the order of event_id
    return np.where(least < n, least, -1)


def _descendants(parent: np.ndarray) -> np.ndarray:
    """How many other events reach each one by following parents."""
    below, open_children = np.zeros(len(parent), np.int64), np.bincount(parent[parent >= 0], minlength=len(parent))
    ready = np.flatnonzero(open_children == 0)
    looped = np.ones(len(parent), bool)
    while len(ready):
        looped[ready] = False
        up = parent[ready]
        ready, up = ready[up >= 0], up[up >= 0]
        np.add.at(below, up, below[ready] + 1)
        np.subtract.at(open_children, up, 1)
        ready = np.unique(up[open_children[up] == 0])
    ring = np.flatnonzero(looped)
    if len(ring):  # every event of a ring is reached by all that reaches the ring
        jump, name = np.where(looped, parent, np.arange(len(parent))), np.arange(len(parent))
        for _ in range(len(ring).bit_length()):
            name = np.minimum(name, name[jump])
            jump = jump[jump]
        total = np.bincount(name[ring], weights=below[ring] + 1, minlength=len(parent)).astype(np.int64)
        below[ring] = total[name[ring]] - 1
    return below


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in _whole_updates(batches):
        parent = _parents(rows)
        top, depth = np.where(parent < 0, np.arange(len(parent)), parent), (parent >= 0).astype(np.int64)
        for _ in range(len(parent).bit_length()):  # each round doubles the steps taken
            depth = depth + depth[top]
            top = top[top]
        none = parent[top] >= 0
        first = pa.array(top, mask=none)
        yield pa.RecordBatch.from_arrays(
            [
                *(rows.column(c).combine_chunks() for c in (*UPDATE, "event_id", "choice")),
                rows.column("event_id").combine_chunks().take(pa.array(parent, mask=parent < 0)),
                pa.array(np.where(none, 0, depth), pa.int32(), mask=none),
                *(rows.column(c).combine_chunks().take(first) for c in ("event_id", "choice", "acting_parties")),
                pa.array(_descendants(parent)),
            ],
            names=[part.split()[0] for part in COLUMNS.split(", ")],
        )
