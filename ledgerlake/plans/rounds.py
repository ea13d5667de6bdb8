"""Mining rounds: issuing (opened) and summarizing (closed) round contracts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerlake.context import DEFAULT_CONTEXT, RunContext
from ledgerlake.plans.common import DEC, ENV, audit, cr, created, created_fields, ev, key_of, raw

# Template names of the two contracts.
OPENED = "IssuingMiningRound"
CLOSED = "SummarizingMiningRound"


def fact_round_opens(events: DataFrame, ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """One row per created ``IssuingMiningRound``: timing and the five issuance rates."""
    return created(events, OPENED).select(
        *ENV,
        cr("round.number", "bigint").alias("round_number"),
        cr("opensAt", "timestamp_ntz").alias("opens_at"),
        cr("targetClosesAt", "timestamp_ntz").alias("target_closes_at"),
        cr("issuancePerFeaturedAppRewardCoupon", DEC).alias("issuance_per_featured_app_coupon"),
        cr("issuancePerUnfeaturedAppRewardCoupon", DEC).alias("issuance_per_unfeatured_app_coupon"),
        cr("issuancePerValidatorRewardCoupon", DEC).alias("issuance_per_validator_coupon"),
        cr("issuancePerSvRewardCoupon", DEC).alias("issuance_per_sv_coupon"),
        cr("optIssuancePerValidatorFaucetCoupon", DEC).alias("issuance_per_validator_faucet_coupon"),
        cr("dso").alias("dso_party"),
        ev("contract_id").alias("contract_id"),
        "template_id",
        *created_fields(),
        key_of("fact_open_round_id", "round_number"),
        *audit(ctx),
        "event_json",
    )


def fact_round_closes(events: DataFrame, ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """One row per created ``SummarizingMiningRound``: issuance config, caps, price, tick duration."""
    c = "issuanceConfig."
    return created(events, CLOSED).select(
        *ENV,
        cr("round.number", "bigint").alias("round_number"),
        cr(c + "amuletToIssuePerYear", DEC).alias("amulet_to_issue_per_year"),
        cr(c + "validatorRewardPercentage", DEC).alias("validator_reward_percentage"),
        cr(c + "appRewardPercentage", DEC).alias("app_reward_percentage"),
        cr(c + "validatorRewardCap", DEC).alias("validator_reward_cap"),
        cr(c + "featuredAppRewardCap", DEC).alias("featured_app_reward_cap"),
        cr(c + "unfeaturedAppRewardCap", DEC).alias("unfeatured_app_reward_cap"),
        cr(c + "optValidatorFaucetCap", DEC).alias("validator_faucet_cap"),
        cr("amuletPrice", DEC).alias("amulet_price_usd"),
        cr("tickDuration.microseconds", "bigint").alias("tick_duration_microseconds"),
        cr("dso").alias("dso_party"),
        "event_type",
        ev("contract_id").alias("contract_id"),
        ev("package_name").alias("package_name"),
        "template_id",
        *created_fields(),
        key_of("fact_mining_round_id", "round_number"),
        *audit(ctx),
        raw("create_arguments.issuanceConfig").alias("issuance_config"),
        "event_json",
    )
