"""The page stream: restart from the checkpoint and agreement with a batch over all pages.

Pages and updates are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import random
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from ledgerlake.streaming import feed
from ledgerlake.streaming.feed import stream_refresh
from tests.ledger_rows import created, transfer, update

T = dt.datetime(2025, 11, 20, 10)


def page_file(folder: str, page_id: int, fetched_at: dt.datetime, updates: list[dict] | None, raw: str | None = None):
    response = raw if raw is not None else json.dumps({"transactions": updates})
    table = pa.table({
        "page_id": pa.array([page_id], pa.int64()),
        "fetched_at": pa.array([fetched_at], pa.timestamp("us")),
        "file_name": pa.array([f"feed/date=2025-11-20/page-{page_id}.json"]),
        "response": pa.array([response]),
    })
    pq.write_table(table, os.path.join(folder, f"page-{page_id}.parquet"))


def amulet(cid):
    return created(cid, "Splice.Amulet:Amulet", {"owner": "p::1"})


def test_stream_restarts_and_newest_page_wins(spark):
    src = tempfile.mkdtemp(prefix="pages-")
    work = tempfile.mkdtemp(prefix="stream-")
    v1 = update("u1", {0: transfer("p::1", [{"amount": "1"}]), 1: amulet("a1"), 2: amulet("a2")}, effective_at=T)
    v2 = update("u1", {0: transfer("p::1", [{"amount": "2"}])}, effective_at=T + dt.timedelta(days=1))
    other = update("u2", {0: amulet("b1")}, effective_at=T)
    # Files arrive out of fetch order: the newest copy of u1 lands first.
    page_file(src, 12, T + dt.timedelta(hours=2), [v2, other])
    page_file(src, 10, T, [v1])
    page_file(src, 11, T + dt.timedelta(hours=1), None, raw="{}")
    events, ck = f"{work}/events", f"{work}/ck"
    first = stream_refresh(spark, src, events, ck)
    got1 = sorted((r.update_id, r.event_id) for r in first.collect())
    assert got1 == [("u1", "u1:0"), ("u2", "u2:0")]
    # Stop, land more pages (a replay of page 10 and a new one), restart from the checkpoint.
    page_file(src, 13, T + dt.timedelta(hours=3), [update("u3", {0: amulet("c1")}, effective_at=T)])
    page_file(src, 14, T - dt.timedelta(hours=1), [v1])
    second = stream_refresh(spark, src, events, ck)
    got2 = sorted((r.update_id, r.event_id, r.effective_at) for r in second.collect())
    assert got2 == [("u1", "u1:0", T + dt.timedelta(days=1)), ("u2", "u2:0", T), ("u3", "u3:0", T)]
    # Running again with nothing new changes nothing.
    third = stream_refresh(spark, src, events, ck)
    assert sorted((r.update_id, r.event_id, r.effective_at) for r in third.collect()) == got2


def test_stream_starts_on_an_empty_folder(spark):
    src = tempfile.mkdtemp(prefix="pages-empty-")
    work = tempfile.mkdtemp(prefix="stream-empty-")
    got = stream_refresh(spark, src, f"{work}/events", f"{work}/ck")
    assert got.count() == 0
    page_file(src, 1, T, [update("u1", {0: amulet("a1")}, effective_at=T)])
    assert [r.event_id for r in stream_refresh(spark, src, f"{work}/events", f"{work}/ck").collect()] == ["u1:0"]


def test_older_copies_change_nothing_and_emptied_days_are_cleared(spark):
    first = update("u1", {0: amulet("a1")}, effective_at=T)
    moved = update("u1", {0: amulet("a1")}, effective_at=T + dt.timedelta(days=2))
    empty = update("u2", {}, effective_at=T)
    stale = update("u2", {0: amulet("a2")}, effective_at=T)
    src, work = tempfile.mkdtemp(prefix="pages-"), tempfile.mkdtemp(prefix="stream-")
    for page, hours, updates in ((1, 1, [first]), (2, 5, [moved, empty]), (3, 2, [stale])):
        page_file(src, page, T + dt.timedelta(hours=hours), updates)
        got = stream_refresh(spark, src, f"{work}/events", f"{work}/cp").collect()
    assert [(r.update_id, r.effective_at) for r in got] == [("u1", T + dt.timedelta(days=2))]


def test_pages_stream_from_a_folder_of_part_files(spark):
    from ledgerlake.streaming.feed import stream_refresh_dir

    data = tempfile.mkdtemp(prefix="landed-")
    os.mkdir(f"{data}/feed_pages.parquet")
    page_file(f"{data}/feed_pages.parquet", 1, T, [update("u1", {0: amulet("a1")}, effective_at=T)])
    assert [r.update_id for r in stream_refresh_dir(spark, data).collect()] == ["u1"]


def test_batches_in_any_order_equal_the_newest_copies(spark, monkeypatch):
    """Redelivered updates that change their day, lose their events or stay, landed page by page and all at once."""
    pick = random.Random(2)
    src = tempfile.mkdtemp(prefix="pages-")
    newest = {}
    for page in range(6):
        hours = pick.randint(0, 5)
        updates = []
        for u in pick.sample(range(8), 4):
            at = T + dt.timedelta(days=pick.randint(0, 2))
            events = {n: amulet(f"{page}-{n}") for n in range(pick.randint(0, 2))}
            updates.append(update(f"u{u}", events, effective_at=at))
            newest[u] = max(newest.get(u, ((-1, 0),)), ((hours, page), at, len(events)))
        page_file(src, page, T + dt.timedelta(hours=hours), updates)
    expected = sorted((f"u{u}:{n}", at) for u, (_, at, count) in newest.items() for n in range(count))
    for files in (2, 1000):
        work = tempfile.mkdtemp(prefix="stream-")
        monkeypatch.setattr(feed.page_stream, "__defaults__", ("*", files))
        got = feed.stream_refresh(spark, src, f"{work}/events", f"{work}/ck").collect()
        assert sorted((r.event_id, r.effective_at) for r in got) == expected
