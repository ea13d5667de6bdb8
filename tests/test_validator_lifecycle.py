"""Validator onboarding lifecycle on made-up governance events."""

from __future__ import annotations

import datetime as dt

from ledgerlake import RunContext
from ledgerlake.model import LedgerModel
from tests.ledger_rows import exercised, raw_rows, update

D = dt.datetime(2025, 10, 1)


def day(n):
    return D + dt.timedelta(days=n)


def request(party, rules="rules-1", req_cid=None):
    return exercised(rules, "DsoRules_StartSvOnboarding", {"candidateParty": party, "candidateName": f"name-{party}",
                                                           "sponsor": "sv::1", "token": "t"},
                     {"onboardingRequest": req_cid or f"req-{party}"}, template="Splice.DsoRules:DsoRules")


def confirm(party, rules="rules-1", req_cid=None):
    return exercised(rules, "DsoRules_ConfirmSvOnboarding", {"newSvParty": party, "newSvName": f"name-{party}",
                                                             "newSvRewardWeight": "10", "reason": "ok"},
                     {"onboardingConfirmed": req_cid or f"req-{party}"}, template="Splice.DsoRules:DsoRules")


def test_terms_of_validators(spark):
    docs = [
        update("a1", {0: request("A")}, effective_at=day(0)),
        update("a2", {0: confirm("A")}, effective_at=day(2)),
        update("b1", {0: request("B", rules="rules-1")}, effective_at=day(0)),
        update("b2", {0: confirm("B", rules="rules-2")}, effective_at=day(1)),
        update("c1", {0: request("C", rules="rules-1", req_cid="req-C1")}, effective_at=day(0)),
        update("c2", {0: request("C", rules="rules-3", req_cid="req-C2")}, effective_at=day(1)),
        update("c3", {0: confirm("C", rules="rules-3", req_cid="req-C2")}, effective_at=day(2)),
        update("d1", {0: exercised("rules-1", "DsoRules_OnboardValidator", {"validator": "D", "sponsor": "sv::1"},
                                   {"validatorLicense": "lic-D"}, template="Splice.DsoRules:DsoRules")}, effective_at=day(3)),
        update("e1", {0: request("E")}, effective_at=day(0)),
        update("e2", {0: exercised("rules-1", "DsoRules_ExpireSvOnboardingRequest", {"cid": "req-E", "sv": "sv::1"},
                                   template="Splice.DsoRules:DsoRules")}, effective_at=day(5)),
        update("f1", {0: request("F")}, effective_at=day(0)),
        update("f2", {0: confirm("F")}, effective_at=day(1)),
        update("f3", {0: exercised("rules-1", "DsoRules_OffboardSv", {"sv": "F"}, {"newDsoRules": "rules-9"},
                                   template="Splice.DsoRules:DsoRules")}, effective_at=day(4)),
        update("g1", {0: confirm("G")}, effective_at=day(1)),
        update("g2", {0: exercised("rules-1", "DsoRules_OffboardSv", {"sv": "G"}, {"newDsoRules": "rules-9"},
                                   template="Splice.DsoRules:DsoRules")}, effective_at=day(2)),
        update("g3", {0: confirm("G", req_cid="req-G2")}, effective_at=day(6)),
    ]
    ctx = RunContext(as_of=day(10))
    rows = LedgerModel(spark, raw=raw_rows(spark, docs), ctx=ctx).validator_onboarding_lifecycle.collect()
    terms = {}
    for r in sorted(rows, key=lambda r: r.term):
        terms.setdefault(r.validator_party, []).append((r.validator_status, r.days_from_request_to_onboarding, r.days_active, r.is_current))
    assert terms == {
        "A": [("active", 2, 8, True)],
        "B": [("active", 1, 9, True)],
        "C": [("active", 2, 8, True)],
        "D": [("active", None, 7, True)],
        "E": [("request_expired", None, None, True)],
        "F": [("offboarded", 1, 3, True)],
        "G": [("offboarded", None, 1, False), ("active", None, 4, True)],
    }
    by = {r.validator_party: r for r in rows}
    assert by["C"].n_requests == 2 and by["D"].validator_type == "validator" and by["E"].expiration_type == "dso_initiated"
