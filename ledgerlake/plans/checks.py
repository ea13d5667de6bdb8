"""The checks each published table declares, for the quality report.

Keys and enumerations follow the tables' grains; freshness limits are 24
hours for ledger facts, 48 hours for governance tables and 72 hours for
prices, assets and labels; round tables must have no missing rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerlake.model import LedgerModel
from ledgerlake.operators.quality import Check
from ledgerlake.plans.valued import DIRECTIONS

LEDGER_FRESHNESS_HOURS = 24
GOVERNANCE_FRESHNESS_HOURS = 48
DIMENSION_FRESHNESS_HOURS = 72


ENVELOPE = ("update_id", "migration_id", "effective_at", "event_id", "event_index")


def _required(*columns: str) -> list[Check]:
    return [Check("not_null", column) for column in columns]


def _event_table(hours: int, id_col: str, *required: str, extra: list[Check] | None = None) -> list[Check]:
    """Freshness, required columns and keys of a table with one row per event."""
    return [
        Check("recency", "effective_at", {"hours": hours}),
        *_required(*ENVELOPE, id_col, *required),
        Check("unique", id_col),
        Check("unique_combination", ("migration_id", "event_id")),
        *(extra or []),
    ]


def declared_checks(m: LedgerModel) -> dict[str, tuple[DataFrame, list[Check]]]:
    """Table name -> (table, checks)."""
    L, G, R = LEDGER_FRESHNESS_HOURS, GOVERNANCE_FRESHNESS_HOURS, DIMENSION_FRESHNESS_HOURS
    sequential = Check("sequential", "round_number", {"step": 1, "grace_hours": 4})
    transfer_columns = (*ENVELOPE, "choice", "output_index", "sender", "provider", "receiver", "amount")
    transfer_choice = Check("accepted_values", "choice", {"values": ["AmuletRules_Transfer"]})
    onboarding_types = {"values": ["validator", "super_validator"]}
    native = {"values": [m.ctx.native_chain]}
    audit = ("inserted_timestamp", "modified_timestamp")
    return {
        "fact_updates": (m.fact_updates, [
            Check("recency", "effective_at", {"hours": L}),
            *_required("update_id", "migration_id", "effective_at", "fact_update_id"),
            Check("unique", "fact_update_id"),
            Check("unique_combination", ("update_id", "migration_id")),
        ]),
        "fact_events": (m.fact_events, _event_table(L, "fact_event_id")),
        "fact_transfers": (m.fact_transfers, [
            Check("recency", "effective_at", {"hours": L}),
            *_required(*transfer_columns, "fact_transfer_id"),
            transfer_choice,
            Check("unique", "fact_transfer_id"),
            Check("unique_combination", ("event_id", "output_index")),
        ]),
        "fact_transfer_summary": (m.fact_transfer_summary, _event_table(L, "fact_transfer_summary_id", "sender", "num_outputs")),
        "fact_balance_changes": (m.fact_balance_changes, [
            Check("recency", "effective_at", {"hours": L}),
            *_required(*ENVELOPE, "party", "fact_balance_change_id"),
            Check("unique", "fact_balance_change_id"),
        ]),
        "fact_amulet_locks": (m.fact_amulet_locks, _event_table(L, "fact_lock_id")),
        "fact_amulet_unlocks": (m.fact_amulet_unlocks, _event_table(L, "fact_amulet_unlocks_id", extra=[
            Check("accepted_values", "unlock_action", {"values": ["unlock", "expire_lock"]})])),
        "fact_app_reward_coupons": (m.fact_app_reward_coupons, _event_table(L, "fact_app_reward_coupon_id")),
        "fact_app_rewards": (m.fact_app_rewards, _event_table(L, "fact_app_reward_id")),
        "fact_round_opens": (m.fact_round_opens, [
            Check("recency", "effective_at", {"hours": L}), *_required(*ENVELOPE, "round_number"), Check("unique", "round_number"), sequential,
        ]),
        "fact_round_closes": (m.fact_round_closes, [
            Check("recency", "effective_at", {"hours": L}), *_required(*ENVELOPE, "round_number", "fact_mining_round_id"),
            Check("unique", "round_number"), Check("unique", "fact_mining_round_id"), sequential,
        ]),
        "token_transfers_usd": (m.token_transfers_usd, [
            *_required(*transfer_columns, "amount_raw", "token_is_verified", "ez_token_transfers_id", *audit),
            transfer_choice,
            Check("accepted_range", "amount", {"lo": 0}),
            Check("accepted_range", "amount_usd", {"lo": 0}),
            Check("unique", "ez_token_transfers_id"),
            Check("unique_combination", ("event_id", "output_index")),
        ]),
        "cex_flows": (m.cex_flows, [
            *_required("update_id", "effective_at", "event_id", "sender", "receiver", "amount", "exchange_name", "direction"),
            Check("accepted_values", "direction", {"values": list(DIRECTIONS)}),
        ]),
        "validator_activity": (m.validator_activity, _event_table(L, "fact_validator_activity_id", "choice", "validator_type", extra=[
            Check("accepted_values", "validator_type", onboarding_types)])),
        "fact_validator_rewards": (m.fact_validator_rewards, _event_table(L, "fact_validator_reward_id")),
        "validator_onboarding_requests": (m.validator_onboarding_requests, _event_table(G, "fact_sv_onboarding_request_id")),
        "validator_onboarding_events": (m.validator_onboarding_events, _event_table(
            G, "fact_validator_onboarding_event_id", "choice", "onboarding_type",
            extra=[Check("accepted_values", "onboarding_type", onboarding_types)])),
        "onboarding_request_expirations": (m.onboarding_request_expirations, _event_table(
            G, "fact_sv_onboarding_expiration_id", "choice", "expiration_type",
            extra=[Check("accepted_values", "expiration_type", {"values": ["dso_initiated", "contract_consumed"]})])),
        "validator_offboarding_events": (m.validator_offboarding_events, _event_table(
            G, "fact_validator_offboarding_event_id", "offboarded_sv_party")),
        "vote_requests": (m.vote_requests, _event_table(G, "fact_vote_request_id", "requester")),
        "votes_cast": (m.votes_cast, [
            Check("recency", "effective_at", {"hours": G}),
            *_required(*ENVELOPE, "choice", "sv", "vote_request_cid", "fact_vote_id"),
            Check("unique", "fact_vote_id"),
        ]),
        "vote_results": (m.vote_results, _event_table(G, "fact_vote_result_id", "request_cid", "outcome")),
        "prices_hourly": (m.prices_hourly, [
            Check("recency", "hour", {"hours": R}),
            *_required("hour", "symbol", "price", "blockchain", "is_native", "token_is_verified", "ez_prices_hourly_id", *audit),
            Check("accepted_values", "blockchain", native),
            Check("accepted_range", "price", {"lo": 0}),
            Check("unique", "hour"),
            Check("unique", "ez_prices_hourly_id"),
        ]),
        "asset_metadata": (m.asset_metadata, [
            Check("recency", "modified_timestamp", {"hours": R}),
            *_required("symbol", "blockchain", "is_native", "token_is_verified", "ez_asset_metadata_id", *audit),
            Check("accepted_values", "blockchain", native),
            Check("unique", "ez_asset_metadata_id"),
        ]),
        "dim_labels": (m.dim_labels, [
            Check("recency", "modified_timestamp", {"hours": R}),
            *_required("blockchain", "address", "dim_labels_id", *audit),
            Check("accepted_values", "blockchain", native),
            Check("unique", "address"),
            Check("unique", "dim_labels_id"),
        ]),
    }
