"""Validator onboarding, activity and offboarding, and governance voting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.context import DEFAULT_CONTEXT, RunContext
from ledgerlake.plans.common import (
    ARR, DEC, ENV, EV, audit, ca, contract_fields, cr, er, ev, exercise_fields, exercised, key_of, raw,
)

START_SV_ONBOARDING = "DsoRules_StartSvOnboarding"
ONBOARD_VALIDATOR = "DsoRules_OnboardValidator"
CONFIRM_SV_ONBOARDING = "DsoRules_ConfirmSvOnboarding"
DSO_EXPIRE_REQUEST = "DsoRules_ExpireSvOnboardingRequest"
REQUEST_EXPIRE = "SvOnboardingRequest_Expire"
OFFBOARD_SV = "DsoRules_OffboardSv"
REPORT_ACTIVE = "ValidatorLicense_ReportActive"
RECORD_LIVENESS = "ValidatorLicense_RecordValidatorLivenessActivity"
REQUEST_VOTE = "DsoRules_RequestVote"
CAST_VOTE = "DsoRules_CastVote"
CLOSE_VOTE = "DsoRules_CloseVoteRequest"


def validator_onboarding_requests(events: DataFrame, ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """One row per request to onboard a super validator: candidate, sponsor, token, request contract."""
    return exercised(events, START_SV_ONBOARDING).select(
        *ENV, "choice", *exercise_fields(),
        ca("candidateName").alias("candidate_name"),
        ca("candidateParticipantId").alias("candidate_participant_id"),
        ca("candidateParty").alias("candidate_party"),
        ca("sponsor").alias("sponsor"),
        ca("token").alias("onboarding_token"),
        er("onboardingRequest").alias("onboarding_request_contract_id"),
        *contract_fields(),
        ev("interface_id").alias("interface_id"),
        key_of("fact_sv_onboarding_request_id", "event_id"),
        *audit(ctx),
        "event_json",
    )


def validator_onboarding_events(events: DataFrame, ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """Validator onboardings and super-validator onboarding confirmations in one schema."""
    return exercised(events, ONBOARD_VALIDATOR, CONFIRM_SV_ONBOARDING).select(
        *ENV, "choice",
        F.when(F.col("choice") == ONBOARD_VALIDATOR, "validator").otherwise("super_validator").alias("onboarding_type"),
        *exercise_fields(),
        F.coalesce(ca("validator"), ca("newSvParty")).alias("validator_party"),
        F.coalesce(ca("validator"), ca("newSvName")).alias("validator_name"),
        ca("contactPoint").alias("contact_point"),
        ca("sponsor").alias("sponsor"),
        ca("version").alias("version"),
        er("validatorLicense").alias("validator_license"),
        ca("newParticipantId").alias("sv_participant_id"),
        ca("newSvParty").alias("sv_party"),
        ca("newSvName").alias("sv_name"),
        ca("newSvRewardWeight", DEC).alias("sv_reward_weight"),
        ca("reason").alias("sv_onboarding_reason"),
        er("onboardingConfirmed").alias("sv_onboarding_confirmed"),
        *contract_fields(),
        ev("interface_id").alias("interface_id"),
        key_of("fact_validator_onboarding_event_id", "event_id"),
        *audit(ctx),
        "event_json",
    )


def onboarding_request_expirations(events: DataFrame, ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """Expired onboarding requests, by the governing party or by the request contract itself."""
    return exercised(events, DSO_EXPIRE_REQUEST, REQUEST_EXPIRE).select(
        *ENV, "choice",
        F.when(F.col("choice") == DSO_EXPIRE_REQUEST, "dso_initiated").otherwise("contract_consumed").alias("expiration_type"),
        *exercise_fields(),
        ca("cid").alias("expired_request_cid"),
        ca("sv").alias("sv_party"),
        F.coalesce(ca("cid"), ev("contract_id")).alias("onboarding_request_contract_id"),
        *contract_fields(),
        ev("interface_id").alias("interface_id"),
        key_of("fact_sv_onboarding_expiration_id", "event_id"),
        *audit(ctx),
        F.to_json(raw("exercise_result")).alias("exercise_result"),
        "event_json",
    )


def validator_offboarding_events(events: DataFrame, ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """Super validators offboarded by governance, with the new rules contract."""
    return exercised(events, OFFBOARD_SV).select(
        *ENV, "choice", *exercise_fields(),
        ca("sv").alias("offboarded_sv_party"),
        er("newDsoRules").alias("new_dso_rules_contract_id"),
        *contract_fields(),
        ev("interface_id").alias("interface_id"),
        key_of("fact_validator_offboarding_event_id", "event_id"),
        *audit(ctx),
        "event_json",
    )


def validator_activity(events: DataFrame, ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """Validator liveness records and super-validator activity reports."""
    return exercised(events, REPORT_ACTIVE, RECORD_LIVENESS).select(
        *ENV, "choice",
        ev("acting_parties[0]").alias("validator_party"),
        F.when(F.col("choice") == REPORT_ACTIVE, "super_validator").otherwise("validator").alias("validator_type"),
        ca("openRoundCid").alias("open_round_cid"),
        ca("closedRoundCid").alias("closed_round_cid"),
        er("couponCid").alias("coupon_cid"),
        er("licenseCid").alias("license_cid"),
        ev("contract_id").alias("contract_id"),
        "template_id",
        key_of("fact_validator_activity_id", "event_id"),
        *audit(ctx),
        "event_json",
    )


def _action_fields(prefix: str) -> list[Column]:
    """Proposed action and reason of a vote request found at ``prefix`` (a path below the event)."""
    p = prefix + "."
    return [
        ev(p + "action.tag").alias("action"),
        ev(p + "action.value.dsoAction.tag").alias("dso_action"),
        ev(p + "action.value.amuletRulesAction.tag").alias("amulet_rules_action"),
        raw(p + "action.value.dsoAction.value").alias("dso_action_value"),
        raw(p + "action.value.amuletRulesAction.value").alias("amulet_rules_value"),
        ev(p + "reason.body").alias("reason_body"),
        ev(p + "reason.url").alias("reason_url"),
    ]


def vote_requests(events: DataFrame, ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """One row per governance vote request: requester, action, reason, timeout, request contract."""
    a = _action_fields("choice_argument")
    return exercised(events, REQUEST_VOTE).select(
        *ENV, "choice",
        ev("acting_parties", ARR).alias("acting_parties"),
        ca("requester").alias("requester"),
        ca("targetEffectiveAt", "timestamp_ntz").alias("target_effective_at"),
        ca("voteRequestTimeout.microseconds", "bigint").alias("vote_timeout_microseconds"),
        a[0], a[1], a[2], a[5], a[6],
        er("voteRequest").alias("vote_request_cid"),
        ev("contract_id").alias("contract_id"),
        key_of("fact_vote_request_id", "event_id"),
        *audit(ctx),
        a[3], a[4],
    )


def votes_cast(events: DataFrame, ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """One row per ballot: each root cast vote, plus the requester's ballot inside each root vote request.

    Candidates are events whose ``create_arguments.trackingCid`` is present (a
    JSON null counts) or that exercise one of the two voting choices. Each
    root voting event is left-joined, within its update, to the non-root
    candidates; an update with two such children yields two rows.
    """
    tracking_present = F.try_variant_get(EV, "$.create_arguments.trackingCid", "variant").isNotNull()
    voting = F.col("choice").isin(CAST_VOTE, REQUEST_VOTE)
    cand = events.filter(tracking_present | voting)
    a = cand.filter(F.col("is_root_event") & voting).select(
        *ENV, "choice",
        ca("requestCid").alias("a_request_cid"),
        er("voteRequest").alias("vote_request_cid"),
        ca("vote.sv").alias("a_sv"),
        ca("vote.accept", "boolean").alias("a_accept"),
        ca("vote.optCastAt", "timestamp_ntz").alias("a_cast_at"),
        raw("choice_argument.vote.reason").alias("a_reason"),
        ev("contract_id").alias("contract_id"),
    )
    b = cand.filter(~F.col("is_root_event")).select(
        F.col("update_id").alias("b_update_id"),
        cr("trackingCid").alias("b_tracking_cid"),
        cr("votes[0][1].sv").alias("b_sv"),
        cr("votes[0][1].accept", "boolean").alias("b_accept"),
        cr("votes[0][1].optCastAt", "timestamp_ntz").alias("b_cast_at"),
        raw("create_arguments.votes[0][1].reason").alias("b_reason"),
    )
    j = a.join(b, F.col("update_id") == F.col("b_update_id"), "left")
    is_cast = F.col("choice") == CAST_VOTE
    return j.select(
        *ENV, "choice",
        F.when(is_cast, F.col("a_request_cid")).otherwise(F.col("vote_request_cid")).alias("request_cid"),
        F.when(is_cast, F.col("b_tracking_cid")).otherwise(F.col("vote_request_cid")).alias("tracking_cid"),
        F.when(is_cast, F.col("a_sv")).otherwise(F.col("b_sv")).alias("sv"),
        F.when(is_cast, F.col("a_accept")).otherwise(F.col("b_accept")).alias("accept"),
        F.when(is_cast, F.col("a_cast_at")).otherwise(F.col("b_cast_at")).alias("opt_cast_at"),
        "contract_id", "vote_request_cid",
        key_of("fact_vote_id", "event_id"),
        *audit(ctx),
        F.when(is_cast, F.col("a_reason")).otherwise(F.col("b_reason")).alias("reason"),
    )


def vote_results(events: DataFrame, ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """One row per closed vote request: outcome, ordered voter lists and tallies (array functions, no shuffle)."""
    votes = F.try_variant_get(EV, "$.exercise_result.request.votes", "array<variant>")
    empty = F.array().cast(ARR)
    accepted = F.coalesce(F.transform(F.filter(votes, lambda v: _ballot_accept(v) == F.lit(True)), _ballot_voter), empty)
    rejected = F.coalesce(F.transform(F.filter(votes, lambda v: _ballot_accept(v) == F.lit(False)), _ballot_voter), empty)
    a = _action_fields("exercise_result.request")
    return exercised(events, CLOSE_VOTE).select(
        *ENV, "choice",
        ev("acting_parties", ARR).alias("acting_parties"),
        ca("requestCid").alias("request_cid"),
        ca("amuletRulesCid").alias("amulet_rules_cid"),
        ca("sv").alias("closing_sv"),
        er("outcome.tag").alias("outcome"),
        er("outcome.value.effectiveAt", "timestamp_ntz").alias("outcome_effective_at"),
        er("completedAt", "timestamp_ntz").alias("completed_at"),
        accepted.alias("accepted_svs"),
        rejected.alias("rejected_svs"),
        er("abstainingSvs", ARR).alias("abstaining_svs"),
        er("offboardedVoters", ARR).alias("offboarded_voters"),
        er("request.trackingCid").alias("tracking_cid"),
        er("request.requester").alias("requester"),
        er("request.targetEffectiveAt", "timestamp_ntz").alias("target_effective_at"),
        er("request.voteBefore", "timestamp_ntz").alias("vote_before"),
        a[0], a[1], a[2], a[5], a[6],
        F.array_size(votes).cast("bigint").alias("total_votes_cast"),
        F.array_size(F.try_variant_get(EV, "$.exercise_result.abstainingSvs", "array<variant>")).cast("bigint").alias("abstaining_count"),
        F.array_size(F.try_variant_get(EV, "$.exercise_result.offboardedVoters", "array<variant>")).cast("bigint").alias("offboarded_count"),
        F.array_size(accepted).cast("bigint").alias("accept_votes"),
        F.array_size(rejected).cast("bigint").alias("reject_votes"),
        ev("contract_id").alias("contract_id"),
        key_of("fact_vote_result_id", "event_id"),
        *audit(ctx),
        "event_json",
        a[3], a[4],
    )


def _ballot_accept(v: Column) -> Column:
    return F.try_variant_get(v, "$[1].accept", "boolean")


def _ballot_voter(v: Column) -> Column:
    return F.try_variant_get(v, "$[0]", "string")
