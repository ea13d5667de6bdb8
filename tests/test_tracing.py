"""Ancestry, fund traces, statements, earnings and catch-up against plain Python on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal, localcontext

from ledgerlake.functions.variant import DEC
from ledgerlake.plans import accounts
from ledgerlake.plans.ancestry import event_ancestry
from ledgerlake.sources import catch_up

T = dt.datetime(2025, 10, 1)


def test_ancestry_of_random_graphs_and_a_deep_chain(spark):
    pick = random.Random(3)
    updates = []
    for u in range(60):
        ids = [f"u{u}:{k}" for k in range(pick.choice((1, 2, 6, 15)))]
        updates.append((f"u{u}", {i: pick.choice((None, pick.choices([*ids, "gone"], k=pick.randint(0, 3)))) for i in ids}))
    updates.append(("deep", {f"deep:{k:05}": [f"deep:{k + 1:05}"] for k in range(10_000)}))
    rows, expected = [], {}
    for uid, events in updates:
        parent = {i: min((p for p, kids in events.items() if p != i and i in (kids or ())), default=None) for i in events}
        children = {i: [c for c, p in parent.items() if p == i] for i in events} if uid != "deep" else None
        for place, (i, kids) in enumerate(events.items()):
            rows += [(uid, m, i, f"choice {i}", [i], kids) for m in (3, 4)]
            if uid == "deep":
                expected[uid, i] = (f"deep:{place - 1:05}" if place else None, place, "deep:00000", 9_999 - place)
                continue
            at, path = i, {i}
            while parent[at] and parent[at] not in path:
                at = parent[at]
                path.add(at)
            below, todo = set(), [i]
            while todo:
                more = [c for c in children[todo.pop()] if c not in below]
                below.update(more)
                todo += more
            depth, top = (None, None) if parent[at] else (len(path) - 1, at)
            expected[uid, i] = (parent[i], depth, top, len(below - {i}))
    schema = "update_id string, migration_id bigint, event_id string, choice string, acting_parties array<string>, child_event_ids array<string>"
    got = event_ancestry(spark.createDataFrame(rows, schema).repartition(7)).collect()
    assert len(got) == len(rows) and any(e[1] is None for e in expected.values())
    for r in got:
        assert (r.parent_event_id, r.depth, r.top_event_id, r.n_descendants) == expected[r.update_id, r.event_id], r
        assert r.top_choice == (r.top_event_id and f"choice {r.top_event_id}") and r.top_acting_parties == (r.top_event_id and [r.top_event_id])


def test_fund_trace_of_random_transfers_with_loops(spark):
    pick = random.Random(5)
    parties = [f"p{k}" for k in range(25)]
    names = {"x1": ["alpha"], "x2": ["beta", None], "x3": ["alpha"]}
    moves = [(pick.choice([*parties, "x1", "x2", "x3"]), pick.choice([*parties, "x1"]), T + dt.timedelta(minutes=pick.randint(0, 90)), pick.choice((0, 1))) for _ in range(160)]
    moves += [(None, "p1", T, 1), ("x1", None, T, 1), moves[0]]
    expected = {}
    for name in ("alpha", "beta", None):
        # every party with all moments at which a chain of k transfers reaches it
        now = {(r, at) for s, r, at, n in moves if n and r and r not in names and name in names.get(s, ())}
        hops = 1
        seen = set()
        while now - seen:
            for party, at in now - seen:
                old = expected.get((name, party), (hops, at))
                expected[name, party] = (old[0], min(old[1], at))
            seen |= now
            now = {(r, later) for party, at in now for s, r, later, n in moves if n and s == party and later > at and r and r not in names}
            hops += 1
    transfers = spark.createDataFrame([(*m[:3], Decimal(m[3])) for m in moves], f"sender string, receiver string, effective_at timestamp_ntz, amount {DEC}")
    labels = spark.createDataFrame([(a, n, "cex") for a, ns in names.items() for n in ns] + [("p1", "no exchange", "wallet")], "address string, label string, label_type string")
    got = {(r.exchange_name, r.party): (r.hops, r.reached_at) for r in accounts.exchange_fund_trace(transfers, labels).collect()}
    assert got == expected and max(h for h, _ in got.values()) > 2


def test_statements_of_a_party_with_most_lines(spark, tmp_path):
    pick = random.Random(7)
    outputs = [
        (f"e{k // 2}", k % 2, 3, "u", T + dt.timedelta(minutes=pick.randint(0, 300)), *pick.choice((("hot", "b"), ("c", "hot"), ("hot", "hot"), ("hot", None))), Decimal(pick.randint(0, 10**12)).scaleb(-10))
        for k in range(400)
    ]
    older = [(*outputs[0][:2], 2, "u", T, "hot", "b", Decimal(999))]
    schema = f"event_id string, output_index bigint, migration_id bigint, update_id string, effective_at timestamp_ntz, sender string, receiver string, amount {DEC}"
    lines = []
    for event, index, _, _, at, sender, receiver, amount in outputs:
        sides = [(sender, "self", receiver, 0)] if sender == receiver else [(sender, "out", receiver, -amount), (receiver, "in", sender, amount)]
        lines += [(party, at, event, index, direction, other, change) for party, direction, other, change in sides if party]
    totals, expected = Counter(), []
    for line in sorted(lines, key=lambda x: (x[0], x[1], x[2], x[3])):
        totals[line[0]] += line[6]
        expected.append((*line, totals[line[0]]))
    path = str(tmp_path / "statements")
    stored = accounts.write_statements(spark, accounts.party_statements(spark.createDataFrame(outputs + older, schema)), path)
    assert sorted(map(tuple, stored.collect())) == expected
    one = accounts.read_statement(spark, path, "c")
    assert sorted(map(tuple, one.collect())) == [x for x in expected if x[0] == "c"]
    assert "PartitionFilters: [isnotnull(party_part" in one._jdf.queryExecution().toString()


def test_earnings_equal_exact_decimals(spark):
    pick = random.Random(9)

    def amount(digits):
        return Decimal(pick.randint(0, 10**digits)).scaleb(-10)

    rounds = [(k, T, f"e{k}", amount(11), pick.choice((None, amount(12)))) for k in range(5)] + [(1, T + dt.timedelta(hours=1), "later", Decimal(5), Decimal(5))]
    coupons = [
        (f"c{k}", 3, "u", f"e{k}", T + dt.timedelta(days=pick.randint(0, 60)), pick.choice(("app", "other", None)), pick.choice((True, False, None)), pick.randint(0, 5), pick.choice((None, amount(20), amount(13))))
        for k in range(300)
    ]
    expired = [(f"c{k}",) for k in range(0, 300, 7)] * 2
    rate, sums = {r[0]: r[3:] for r in rounds[:5]}, {}
    with localcontext(prec=60):
        for cid, _, _, _, at, app, featured, number, n in coupons:
            row = sums.setdefault((at.date().replace(day=1), app), [0, 0, 0, Decimal(0), Decimal(0)])
            gone = int(cid[1:]) % 7 == 0
            price = rate.get(number, (None, None))[0 if featured else 1]
            row[0] += 1
            row[1] += gone
            row[2] += n is None or price is None
            row[3 + gone] += (n or 0) * (price or 0)
        expected = {(*k, *v[:3], *(x.quantize(Decimal("1e-10"), ROUND_HALF_UP) for x in v[3:])) for k, v in sums.items()}
    got = accounts.app_earnings_monthly(
        spark.createDataFrame([*coupons, ("c1", 2, "u", "old", T, "app", True, 1, Decimal(9))], "coupon_contract_id string, migration_id bigint, update_id string, event_id string, "
                              f"effective_at timestamp_ntz, app_provider string, is_featured_app boolean, round_number bigint, coupon_amount {DEC}"),
        spark.createDataFrame(rounds, f"round_number bigint, effective_at timestamp_ntz, event_id string, issuance_per_featured_app_coupon {DEC}, issuance_per_unfeatured_app_coupon {DEC}"),
        spark.createDataFrame(expired, "contract_id string"),
    )
    assert set(map(tuple, got.collect())) == expected


def test_catching_up_goes_on_after_a_stop(spark, tmp_path, monkeypatch):
    archive = spark.createDataFrame([(f"u{k}", 3 + k // 60, T + dt.timedelta(seconds=20 * k)) for k in range(100)], "update_id string, migration_id bigint, record_time timestamp_ntz")
    after = catch_up.cursors.updates_after
    monkeypatch.setattr(catch_up.cursors, "updates_after", lambda *args: after(*args, page_size=5, pages=3))
    whole = catch_up.catch_up(spark, archive, str(tmp_path / "a")).collect()
    part = catch_up.catch_up(spark, archive.where("record_time < timestamp_ntz'2025-10-01 00:10:00'"), str(tmp_path / "b")).collect()
    rest = catch_up.catch_up(spark, archive, str(tmp_path / "b")).collect()
    assert len(part) == 30 and len(whole) == len(rest) == 100
    assert len({r.runs for r in whole}) == 1 and rest[0].runs > part[0].runs
    assert sorted(r.update_id for r in rest) == sorted(r.update_id for r in archive.collect())


def test_catching_up_reads_only_the_next_hours(spark, tmp_path, monkeypatch):
    archive = spark.range(1000).selectExpr("concat('u', id) AS update_id", "3 + id div 570 AS migration_id", "timestamp_ntz'2025-10-01 00:00:00' + make_dt_interval(0, 0, 0, 90 * id) AS record_time")
    offered, after = [], catch_up.cursors.updates_after

    def next_updates(feed, *cursor):
        offered.append(feed.count())
        return after(feed, *cursor, page_size=100, pages=2)

    monkeypatch.setattr(catch_up.cursors, "PAGE_SIZE", 20)
    monkeypatch.setattr(catch_up.cursors, "updates_after", lambda feed, *cursor: next_updates(catch_up.cursors.after_cursor(feed, *cursor), *cursor))
    got = catch_up.catch_up(spark, archive, str(tmp_path / "raw")).collect()
    assert sorted(r.update_id for r in got) == sorted(f"u{k}" for k in range(1000))
    assert max(offered) < 300


def test_deposit_wallets_send_to_one_exchange_only(spark):
    names = {"x1": ["alpha", "zeta"], "x2": ["alpha"], "x3": ["beta"], "n1": [None], "n2": [None]}
    moves = [("a", w, 1) for w in ("one", "two", "mixed", "unnamed", "half", "labelled", "outside")] + [("b", "one", 2), ("x1", "one", 4)]
    moves += [("one", "x1", 3), ("one", "x2", 4), ("two", "x1", 1), ("two", "x3", 1), ("mixed", "x1", 1), ("mixed", "n1", 1), ("unnamed", "n1", 1), ("unnamed", "n2", 1)]
    moves += [("half", "x1", 1), ("half", "a", 0), ("labelled", "x1", 1), ("outside", "x1", 1), ("outside", "b", 1), ("only sends", "x1", 1), ("one", "one", 9), ("one", None, 9)]
    rows = [(f"e{k}", 0, 3, "u", T + dt.timedelta(hours=k), s, r, Decimal(n)) for k, (s, r, n) in enumerate(moves)]
    older = [(rows[9][0], 0, 2, "u", T, "one", "b", Decimal(1))]
    transfers = spark.createDataFrame(rows + older, f"event_id string, output_index bigint, migration_id bigint, update_id string, effective_at timestamp_ntz, sender string, receiver string, amount {DEC}")
    labels = spark.createDataFrame([(a, n, "cex") for a, ns in names.items() for n in ns] + [("labelled", "x", "wallet")], "address string, label string, label_type string")
    got = {r.party: tuple(r)[1:5] for r in accounts.exchange_deposit_wallets(transfers, labels).collect()}
    assert got == {"one": ("alpha", 3, 7, 7), "unnamed": (None, 1, 1, 2), "half": ("alpha", 1, 1, 1)}
