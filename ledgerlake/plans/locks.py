"""Amulet locks, their unlocks and the lock lifecycle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.context import DEFAULT_CONTEXT, RunContext
from ledgerlake.functions.exact import greatest_strict, midnights_between
from ledgerlake.functions.timefmt import ts_lit
from ledgerlake.plans.common import (
    ARR, DEC, ENV, audit, ca, cr, created, created_fields, er, ev, exercised, key_of, raw, tx_meta,
)

UNLOCK = "LockedAmulet_Unlock"
OWNER_EXPIRE = "LockedAmulet_OwnerExpireLock"


def fact_amulet_locks(events: DataFrame, ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """One row per created ``LockedAmulet``: amount, owner, expiry and holders of the lock."""
    return created(events, "LockedAmulet").select(
        *ENV,
        cr("amulet.amount.initialAmount", DEC).alias("locked_amount"),
        cr("amulet.amount.createdAt.number", "bigint").alias("amount_created_at_round"),
        cr("amulet.amount.ratePerRound.rate", DEC).alias("rate_per_round"),
        cr("amulet.owner").alias("amulet_owner"),
        cr("lock.expiresAt", "timestamp_ntz").alias("lock_expires_at"),
        cr("lock.holders", ARR).alias("lock_holders"),
        ev("contract_id").alias("locked_amulet_contract_id"),
        *created_fields(),
        ev("package_name").alias("package_name"),
        "template_id",
        key_of("fact_lock_id", "event_id"),
        *audit(ctx),
        raw("create_arguments.lock").alias("lock_details"),
    )


def fact_amulet_unlocks(events: DataFrame, ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """One row per root unlock or owner expiry, with the amulet it created in the same update.

    The created amulet is found by a left join on ``(update_id, contract_id)``;
    both sides are narrow projections, and each update holds few amulets.
    """
    unlocks = exercised(events, UNLOCK, OWNER_EXPIRE).filter(F.col("is_root_event")).select(
        *ENV, "choice",
        ev("acting_parties", ARR).alias("acting_parties"),
        F.when(F.col("choice") == UNLOCK, "unlock").otherwise("expire_lock").alias("unlock_action"),
        ca("openRoundCid").alias("open_round_cid"),
        er("amuletSum.amulet").alias("unlocked_amulet_cid"),
        er("amuletSum.amuletPrice", DEC).alias("amulet_price"),
        er("amuletSum.round.number", "bigint").alias("round_number"),
        tx_meta("reason").alias("unlock_reason"),
        tx_meta("tx-kind").alias("tx_kind"),
        "event_type",
        ev("contract_id").alias("locked_amulet_contract_id"),
        ev("consuming", "boolean").alias("consuming"),
    )
    amulets = created(events, ":Amulet").select(
        F.col("update_id").alias("b_update_id"),
        ev("contract_id").alias("b_contract_id"),
        cr("amount.initialAmount", DEC).alias("unlocked_amount"),
        cr("amount.createdAt.number", "bigint").alias("created_at_round"),
        cr("amount.ratePerRound.rate", DEC).alias("rate_per_round"),
        cr("owner").alias("owner"),
        ev("created_at", "timestamp_ntz").alias("amulet_created_at"),
    )
    j = unlocks.join(
        amulets,
        (F.col("update_id") == F.col("b_update_id")) & (F.col("unlocked_amulet_cid") == F.col("b_contract_id")),
        "left",
    )
    return j.select(
        *ENV, "choice", "acting_parties", "unlock_action", "open_round_cid", "unlocked_amulet_cid",
        "amulet_price", "round_number", "unlock_reason", "tx_kind", "unlocked_amount", "created_at_round",
        "rate_per_round", "owner", "amulet_created_at", "event_type", "locked_amulet_contract_id", "consuming",
        F.col("b_contract_id").alias("created_amulet_contract_id"),
        key_of("fact_amulet_unlocks_id", "event_id"),
        *audit(ctx),
    )


def amulet_lock_lifecycle(locks: DataFrame, unlocks: DataFrame, ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """Each lock with its unlock (if any), status as of ``ctx.as_of`` and durations.

    Status: ``unlocked`` when an unlock matched, else ``expired`` when the
    expiry is before ``as_of``, else ``locked``. Only root unlocks count, so a
    lock released inside another choice stays ``locked`` or ``expired``.
    """
    as_of = ts_lit(ctx.as_of)
    l = locks.select(
        "locked_amulet_contract_id", "amulet_owner", "lock_holders", F.col("effective_at").alias("locked_at"),
        "lock_expires_at", "locked_amount", "amount_created_at_round", "rate_per_round",
        F.col("event_id").alias("lock_event_id"), "created_at", "signatories", "observers",
        F.col("modified_timestamp").alias("l_modified"), F.col("inserted_timestamp").alias("l_inserted"),
    )
    u = unlocks.select(
        F.col("locked_amulet_contract_id").alias("u_cid"), F.col("effective_at").alias("unlocked_at"),
        "unlocked_amount", "unlock_action", "unlock_reason", "tx_kind",
        F.col("amulet_price").alias("unlock_amulet_price"), F.col("round_number").alias("unlock_round_number"),
        "created_amulet_contract_id", F.col("event_id").alias("unlock_event_id"),
        F.col("modified_timestamp").alias("u_modified"), F.col("inserted_timestamp").alias("u_inserted"),
    )
    j = l.join(u, F.col("locked_amulet_contract_id") == F.col("u_cid"), "left")
    unlocked = F.col("unlock_event_id").isNotNull()
    expired = F.col("lock_expires_at") < as_of
    return j.select(
        "locked_amulet_contract_id", "amulet_owner", "lock_holders", "locked_at", "lock_expires_at", "unlocked_at",
        "locked_amount", "unlocked_amount", "amount_created_at_round", "rate_per_round", "unlock_action",
        "unlock_reason", "tx_kind", "unlock_amulet_price", "unlock_round_number", "created_amulet_contract_id",
        "lock_event_id", "unlock_event_id",
        F.when(unlocked, "unlocked").when(expired, "expired").otherwise("locked").alias("lock_status"),
        midnights_between("locked_at", "unlocked_at").alias("days_locked_before_unlock"),
        F.when(~unlocked & (F.col("lock_expires_at") >= as_of), midnights_between(F.col("locked_at"), as_of))
        .cast("bigint").alias("days_locked_current"),
        F.coalesce(
            F.when(unlocked, F.col("lock_expires_at") < F.col("unlocked_at")).otherwise(expired), F.lit(False)
        ).alias("was_unlocked_after_expiry"),
        F.coalesce("unlocked_at", "locked_at").alias("most_recent_activity"),
        key_of("ez_amulet_lock_lifecycle_id", "lock_event_id"),
        greatest_strict("l_inserted", "u_inserted").alias("inserted_timestamp"),
        greatest_strict("l_modified", "u_modified").alias("modified_timestamp"),
        "created_at", "signatories", "observers",
    )
