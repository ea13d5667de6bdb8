"""App reward coupons, their expirations, and validator rewards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.context import DEFAULT_CONTEXT, RunContext
from ledgerlake.functions.exact import sub
from ledgerlake.functions.variant import quoted
from ledgerlake.plans.common import (
    ARR, DEC, ENV, EV, audit, ca, cr, created, created_fields, er, ev, exercised, key_of, raw,
)
from ledgerlake.plans.ledger import TRANSFER

COUPON_EXPIRE = "AppRewardCoupon_DsoExpire"

# Metadata key under which a transfer reports the validator rewards it collects
# (note the extra leading label compared with other metadata keys).
VALIDATOR_REWARDS_KEY = "amulet.splice.lfdecentralizedtrust.org/validator-rewards"


def fact_app_reward_coupons(events: DataFrame, ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """One row per created ``AppRewardCoupon``."""
    return created(events, "AppRewardCoupon").select(
        *ENV,
        cr("amount", DEC).alias("coupon_amount"),
        cr("provider").alias("app_provider"),
        cr("beneficiary").alias("beneficiary"),
        cr("featured", "boolean").alias("is_featured_app"),
        cr("round.number", "bigint").alias("round_number"),
        cr("dso").alias("dso_party"),
        "event_type",
        ev("contract_id").alias("coupon_contract_id"),
        ev("package_name").alias("package_name"),
        "template_id",
        *created_fields(),
        key_of("fact_app_reward_coupon_id", "event_id"),
        *audit(ctx),
        "event_json",
    )


def fact_app_rewards(events: DataFrame, ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """One row per coupon expired by the governing party (the amount forgone), root or not."""
    return exercised(events, COUPON_EXPIRE).select(
        *ENV, "choice",
        ev("acting_parties", ARR).alias("acting_parties"),
        ca("closedRoundCid").alias("closed_round_cid"),
        er("amount", DEC).alias("reward_amount"),
        er("featured", "boolean").alias("is_featured_app"),
        ev("contract_id").alias("contract_id"),
        "template_id",
        key_of("fact_app_reward_id", "event_id"),
        *audit(ctx),
    )


def fact_validator_rewards(events: DataFrame, ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """Transfers that collect validator rewards: gross, burned and net (exact), with the issuing round."""
    reward_path = "$.exercise_result.meta.values" + quoted(VALIDATOR_REWARDS_KEY)
    t = exercised(events, TRANSFER).filter(F.try_variant_get(EV, reward_path, "variant").isNotNull())
    reward = F.try_variant_get(EV, reward_path, DEC)
    burned = F.try_variant_get(EV, "$.exercise_result.meta.values" + quoted("splice.lfdecentralizedtrust.org/burned"), DEC)
    return t.select(
        *ENV, "choice",
        ev("acting_parties", ARR).alias("acting_parties"),
        ca("context.issuingMiningRounds[0][0].number", "bigint").alias("mining_round"),
        ca("transfer.sender").alias("validator_party"),
        reward.alias("reward_amount"),
        burned.alias("burned_amount"),
        sub(reward, burned).alias("net_reward_amount"),
        er("round.number", "bigint").alias("round_number"),
        ev("contract_id").alias("contract_id"),
        key_of("fact_validator_reward_id", "event_id"),
        *audit(ctx),
        raw("choice_argument.context.validatorRights").alias("validator_rights"),
        raw("choice_argument.context.issuingMiningRounds").alias("issuing_mining_rounds"),
        raw("exercise_result").alias("exercise_result"),
        raw("exercise_result.meta.values").alias("all_meta_values"),
        raw("exercise_result.summary").alias("transfer_summary"),
    )
