"""Edge cases of the silver layer and the ledger facts, on made-up updates."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlake import RunContext
from ledgerlake.model import LedgerModel
from ledgerlake.operators.silver import silver_events, silver_updates
from tests.ledger_rows import T0, created, exercised, raw_rows, transfer, update

META = "splice.lfdecentralizedtrust.org/"


def model(spark, docs):
    return LedgerModel(spark, raw=raw_rows(spark, docs))


def test_redelivery_keeps_latest_load_and_greatest_text_on_ties(spark):
    first = update("u1", {0: transfer("p::1", [{"receiver": "p::2", "amount": "1"}])})
    changed = update("u1", {0: transfer("p::1", [{"receiver": "p::2", "amount": "2"}])})
    tie_a = update("u2", {0: transfer("p::1", [{"receiver": "p::2", "amount": "3"}])})
    tie_b = update("u2", {0: transfer("p::1", [{"receiver": "p::2", "amount": "4"}])})
    other_migration = update("u1", {0: transfer("p::1", [{"receiver": "p::2", "amount": "5"}])}, migration=4)
    loaded = T0 + dt.timedelta(hours=1)
    raw = raw_rows(spark, [(first, loaded), (changed, loaded + dt.timedelta(hours=1)), (tie_a, loaded), (tie_b, loaded),
                           (other_migration, loaded)])
    m = LedgerModel(spark, raw=raw)
    got = {(r.update_id, r.migration_id): r.amount for r in m.fact_transfers.collect()}
    assert got == {("u1", 3): Decimal("2"), ("u2", 3): Decimal("4"), ("u1", 4): Decimal("5")}
    assert silver_updates(raw).count() == 3


def test_rounds_come_from_latest_copies_however_their_template_is_written(spark):
    def opened(uid, number):
        return update(uid, {0: created(f"c-{uid}", "Splice.Round:IssuingMiningRound", {"round": {"number": number}})})

    loaded = T0 + dt.timedelta(hours=1)
    raw = raw_rows(spark, [(opened("u1", "1"), loaded), (opened("u2", "2"), loaded), (opened("u3", "3"), loaded),
                           (update("u3", {0: created("c", "Splice.Amulet:Amulet", {})}), loaded + dt.timedelta(hours=1))])
    escaped = F.replace("update_json", F.lit("IssuingMiningRound"), F.lit("\\u0049ssuingMiningRound"))
    raw = raw.withColumn("update_json", F.when(F.col("update_id") == "u2", escaped).otherwise(F.col("update_json")))
    as_variant = raw.withColumn("update_json", F.parse_json("update_json"))
    for feed in (raw, as_variant):
        assert sorted(r.round_number for r in LedgerModel(spark, raw=feed).fact_round_opens.collect()) == [1, 2]


def test_event_index_is_numeric_and_roots_flagged(spark):
    events = {n: created(f"c{n}", "Splice.Amulet:Amulet", {"owner": "p::1"}) for n in range(12)}
    doc = update("u9", events, roots=(0, 10))
    no_roots = update("u10", {0: created("c", "Splice.Amulet:Amulet", {})}, no_roots=True)
    empty = update("u11", {})
    raw = raw_rows(spark, [doc, no_roots, empty])
    ev = silver_events(raw).collect()
    by_id = {r.event_id: r for r in ev}
    assert by_id["u9:10"].event_index == 10 and by_id["u9:2"].event_index == 2
    assert by_id["u9:10"].is_root_event and not by_id["u9:2"].is_root_event
    assert by_id["u10:0"].is_root_event is False
    ups = {r.update_id: r for r in silver_updates(raw).collect()}
    assert ups["u11"].event_ids == [] and ups["u11"].event_count == 0
    assert ups["u9"].event_ids == sorted(f"u9:{n}" for n in range(12))
    assert sum(r.event_count for r in ups.values()) == len(ev)


def test_transfer_outputs_fees_and_rewards(spark):
    # The worked example: two outputs, the second without receiver; reward with a burn.
    t = transfer(
        "party::1",
        [{"receiver": "party::2", "amount": "10.0000000001", "receiverFeeRatio": "0.5", "lock": None}, {"amount": 2.5}],
        fees=["0.04", "0.02"],
        meta={META + "tx-kind": "transfer", META + "burned": "0.0000000001",
              "amulet." + META + "validator-rewards": "1.0123456789"},
        summary={"balanceChanges": [["party::2", {"changeToInitialAmountAsOfRoundZero": "10", "changeToHoldingFeesRate": "0.0001"}]]},
    )
    no_outputs = transfer("party::3", [], fees=["0.5"])
    missing = transfer("party::4", [{"receiver": None}, {"receiver": "party::5", "amount": "1"}], fees=["0.1"])
    reward_no_burn = transfer("party::6", [{"amount": "1"}], meta={"amulet." + META + "validator-rewards": "3"})
    m = model(spark, [update("u1", {0: t}), update("u2", {0: no_outputs}), update("u3", {0: missing}),
                      update("u4", {0: reward_no_burn})])
    tr = sorted(m.fact_transfers.collect(), key=lambda r: (r.update_id, r.output_index))
    u1 = [r for r in tr if r.update_id == "u1"]
    assert [(r.receiver, r.amount) for r in u1] == [("party::2", Decimal("10.0000000001")), ("party::1", Decimal("2.5"))]
    assert u1[0].tx_kind == "transfer"
    assert not [r for r in tr if r.update_id == "u2"]
    u3 = [r for r in tr if r.update_id == "u3"]
    assert (u3[0].receiver, u3[0].amount) == ("party::4", Decimal("0"))
    s = {r.update_id: r for r in m.fact_transfer_summary.collect()}
    assert s["u1"].num_outputs == 2 and s["u1"].total_output_fees == Decimal("0.06")
    assert s["u1"].total_receiver_fee_ratio == Decimal("0.5") and s["u1"].receivers == ["party::2", "party::1"]
    assert s["u2"].num_outputs is None and s["u2"].receivers is None and s["u2"].total_output_fees is None
    assert s["u3"].total_output_fees == Decimal("0.1")
    assert s["u3"].total_receiver_fee_ratio is None
    bc = m.fact_balance_changes.collect()
    assert len(bc) == 1 and bc[0].party == "party::2" and bc[0].change_to_initial_amount == Decimal("10")
    rw = {r.update_id: r for r in m.fact_validator_rewards.collect()}
    assert rw["u1"].mining_round == 5 and rw["u1"].net_reward_amount == Decimal("1.0123456788")
    assert rw["u4"].burned_amount is None and rw["u4"].net_reward_amount is None
    assert set(rw) == {"u1", "u4"}


def test_surrogate_keys_match_md5_text(spark):
    import hashlib

    m = model(spark, [update("u1", {0: transfer("p::1", [{"amount": "1"}])})])
    r = m.fact_transfers.collect()[0]
    assert r.fact_transfer_id == hashlib.md5(b"u1:0-0").hexdigest()
    p = m.fact_events.collect()[0]
    assert p.fact_event_id == hashlib.md5(b"u1:0").hexdigest()


def test_unlocks_join_created_amulet_and_lifecycle_statuses(spark):
    as_of = dt.datetime(2025, 12, 1)
    def lock(cid, expires):
        return created(cid, "Splice.AmuletRules:LockedAmulet", {
            "amulet": {"owner": "p::1", "amount": {"initialAmount": "5", "createdAt": {"number": "1"}, "ratePerRound": {"rate": "0.1"}}},
            "lock": {"expiresAt": expires.strftime("%Y-%m-%dT%H:%M:%S.%fZ"), "holders": ["h::1"]}})
    def unlock(cid, amulet, choice="LockedAmulet_Unlock"):
        return exercised(cid, choice, {"openRoundCid": "r1"}, {"amuletSum": {"amulet": amulet, "amuletPrice": "0.2", "round": {"number": "3"}},
                                                                "meta": {"values": {META + "reason": "done"}}},
                         template="Splice.AmuletRules:LockedAmulet")
    amulet = lambda cid: created(cid, "Splice.Amulet:Amulet", {"owner": "p::1", "amount": {"initialAmount": "5", "createdAt": {"number": "3"}, "ratePerRound": {"rate": "0.1"}}})
    late = dt.datetime(2026, 1, 1)
    early = dt.datetime(2025, 10, 2)
    docs = [
        update("l1", {0: lock("L1", late)}, effective_at=dt.datetime(2025, 10, 1, 23, 59)),
        update("l2", {0: lock("L2", early)}),
        update("l3", {0: lock("L3", late)}),
        update("l4", {0: lock("L4", early)}),
        update("l5", {0: lock("L5", as_of)}),
        update("x1", {0: unlock("L1", "A1"), 1: amulet("A1")}, effective_at=dt.datetime(2025, 10, 2, 0, 1)),
        update("x3", {0: exercised("other", "Some_Choice", children=["x3:1"]), 1: unlock("L3", "A3")}),
        update("x4", {0: unlock("L4", "missing", "LockedAmulet_OwnerExpireLock")}, effective_at=dt.datetime(2025, 10, 5)),
    ]
    m = LedgerModel(spark, raw=raw_rows(spark, docs), ctx=RunContext(as_of=as_of))
    un = {r.locked_amulet_contract_id: r for r in m.fact_amulet_unlocks.collect()}
    assert set(un) == {"L1", "L4"}
    assert un["L1"].created_amulet_contract_id == "A1" and un["L1"].unlocked_amount == Decimal("5")
    assert un["L4"].created_amulet_contract_id is None and un["L4"].unlock_action == "expire_lock"
    lc = {r.locked_amulet_contract_id: r for r in m.amulet_lock_lifecycle.collect()}
    assert lc["L1"].lock_status == "unlocked" and lc["L1"].days_locked_before_unlock == 1
    assert lc["L1"].was_unlocked_after_expiry is False
    assert lc["L2"].lock_status == "expired" and lc["L2"].was_unlocked_after_expiry is True
    assert lc["L2"].days_locked_current is None and lc["L2"].inserted_timestamp is None
    assert lc["L3"].lock_status == "locked" and lc["L3"].days_locked_current == 61
    assert lc["L4"].lock_status == "unlocked" and lc["L4"].was_unlocked_after_expiry is True
    assert lc["L5"].lock_status == "locked" and lc["L5"].days_locked_current == 61


def test_votes_tracking_cid_presence_and_two_children(spark):
    ballot = lambda sv, accept: {"sv": sv, "accept": accept, "optCastAt": None, "reason": {"url": "", "body": ""}}
    req = lambda: exercised("dso-rules", "DsoRules_RequestVote", {"requester": "sv::1"}, {"voteRequest": "VR1"})
    vr_null = created("VR1", "Splice.DsoRules:VoteRequest", {"trackingCid": None, "votes": [["sv1", ballot("sv::1", True)]]})
    vr_absent = created("VR2", "Splice.DsoRules:VoteRequest", {"votes": [["sv1", ballot("sv::1", True)]]})
    vr_set = created("VR3", "Splice.DsoRules:VoteRequest", {"trackingCid": "VR0", "votes": [["sv1", ballot("sv::1", False)]]})
    cast = exercised("VR0", "DsoRules_CastVote", {"requestCid": "VR0", "vote": ballot("sv::2", None)}, {"voteRequest": "VR9"})
    docs = [
        update("v1", {0: req(), 1: vr_null}),
        update("v2", {0: req(), 1: vr_absent}),
        update("v3", {0: req(), 1: vr_set, 2: vr_null}),
        update("v4", {0: cast, 1: vr_set}),
    ]
    rows = model(spark, docs).votes_cast.collect()
    by = {}
    for r in rows:
        by.setdefault(r.update_id, []).append(r)
    assert by["v1"][0].sv == "sv::1" and by["v1"][0].accept is True and by["v1"][0].tracking_cid == "VR1"
    assert len(by["v2"]) == 1 and by["v2"][0].sv is None
    assert len(by["v3"]) == 2 and len({r.fact_vote_id for r in by["v3"]}) == 1
    assert by["v4"][0].sv == "sv::2" and by["v4"][0].accept is None and by["v4"][0].tracking_cid == "VR0"


def test_vote_results_lists_and_tallies(spark):
    v = lambda name, accept: [name, {"sv": name, "accept": accept}]
    close = exercised("dso-rules", "DsoRules_CloseVoteRequest", {"requestCid": "VR1"}, {
        "outcome": {"tag": "VRO_Accepted", "value": {"effectiveAt": "2025-10-02T00:00:00.000000Z"}},
        "abstainingSvs": ["sv4"], "offboardedVoters": [],
        "request": {"votes": [v("sv1", True), v("sv2", False), v("sv3", True), v("sv5", None)],
                    "action": {"tag": "ARC_DsoRules", "value": {"dsoAction": {"tag": "SRARC_SetConfig", "value": {}}}},
                    "reason": {"body": "é" * 5000, "url": "u"}}})
    empty = exercised("dso-rules", "DsoRules_CloseVoteRequest", {"requestCid": "VR2"}, {"request": {}})
    rows = {r.update_id: r for r in model(spark, [update("c1", {0: close}), update("c2", {0: empty})]).vote_results.collect()}
    r = rows["c1"]
    assert r.accepted_svs == ["sv1", "sv3"] and r.rejected_svs == ["sv2"]
    assert (r.accept_votes, r.reject_votes, r.total_votes_cast, r.abstaining_count, r.offboarded_count) == (2, 1, 4, 1, 0)
    assert r.dso_action == "SRARC_SetConfig" and r.amulet_rules_action is None and len(r.reason_body) == 5000
    e = rows["c2"]
    assert e.accepted_svs == [] and e.accept_votes == 0 and e.total_votes_cast is None and e.abstaining_count is None
