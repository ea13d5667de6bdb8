"""Core ledger tables: public updates and events, transfers, summaries, balance changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.context import DEFAULT_CONTEXT, RunContext
from ledgerlake.plans.common import (
    ARR, DEC, ENV, audit, ca, er, ev, exercised, key_of, raw, tx_meta,
)

TRANSFER = "AmuletRules_Transfer"


def fact_updates(silver_updates: DataFrame) -> DataFrame:
    """Public view of de-duplicated updates, with ``fact_update_id`` = MD5 of the update id."""
    return silver_updates.select(
        "update_id", "migration_id", "record_time", "effective_at", "synchronizer_id", "workflow_id",
        "root_event_ids", "event_count", key_of("fact_update_id", "update_id"),
        "inserted_timestamp", "modified_timestamp",
    )


def fact_events(events: DataFrame, ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """Every event with its common fields typed; payload objects passed through as VARIANT."""
    return events.select(
        *ENV, "is_root_event", "event_type", "choice",
        ev("consuming", "boolean").alias("consuming"),
        ev("contract_id").alias("contract_id"),
        "template_id",
        ev("package_name").alias("package_name"),
        ev("interface_id").alias("interface_id"),
        ev("acting_parties", ARR).alias("acting_parties"),
        ev("signatories", ARR).alias("signatories"),
        ev("observers", ARR).alias("observers"),
        ev("child_event_ids", ARR).alias("child_event_ids"),
        ev("created_at", "timestamp_ntz").alias("created_at"),
        key_of("fact_event_id", "event_id"),
        *audit(ctx),
        raw("choice_argument").alias("choice_argument"),
        raw("exercise_result").alias("exercise_result"),
        raw("create_arguments").alias("create_arguments"),
        "event_json",
    )


def _outputs() -> Column:
    return F.try_variant_get(F.col("event_json"), "$.choice_argument.transfer.outputs", "array<variant>")


def fact_transfers(events: DataFrame, ctx: RunContext = DEFAULT_CONTEXT, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per output of each transfer; receiver defaults to the sender, amount to 0.

    ``posexplode`` of the outputs array is a narrow operation: no shuffle. Columns
    of the event named in ``keep`` come along.
    """
    t = exercised(events, TRANSFER).select(
        *ENV, "choice",
        ca("transfer.sender").alias("sender"),
        ca("transfer.provider").alias("provider"),
        tx_meta("tx-kind").alias("tx_kind"),
        *keep,
        F.posexplode(_outputs()).alias("output_index", "o"),
    )
    o = F.col("o")
    return t.select(
        *ENV, "choice",
        F.col("output_index").cast("bigint").alias("output_index"),
        "sender", "provider",
        F.coalesce(F.try_variant_get(o, "$.receiver", "string"), F.col("sender")).alias("receiver"),
        F.coalesce(F.try_variant_get(o, "$.amount", DEC), F.lit(0).cast(DEC)).alias("amount"),
        F.try_variant_get(o, "$.receiverFeeRatio", DEC).alias("receiver_fee_ratio"),
        "tx_kind",
        key_of("fact_transfer_id", "event_id", F.col("output_index").cast("bigint")),
        *audit(ctx),
        F.try_variant_get(o, "$.lock", "variant").alias("lock"),
        *keep,
    )


# Per-element sums use 37 digits so each addition stays exact at scale 10.
_ACC = "decimal(37,10)"


def _sum_skip_nulls(values: Column) -> Column:
    """Exact sum of an array of decimals; NULLs skipped, NULL when all are (or the array is empty)."""
    zero = F.lit(None).cast(_ACC)
    return F.aggregate(
        values,
        zero,
        lambda acc, x: F.when(x.isNull(), acc).when(acc.isNull(), x.cast(_ACC)).otherwise((acc + x.cast(_ACC)).cast(_ACC)),
    ).cast(DEC)


def fact_transfer_summary(events: DataFrame, ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """One row per transfer: fees, round context, output count and totals, receivers in order.

    Output-level figures are array functions on the transfer's own row, so the
    table needs no explode-group-rejoin and no shuffle. With no outputs the
    four output aggregates are NULL.
    """
    t = exercised(events, TRANSFER).withColumn("_outs", _outputs()).withColumn(
        "_fees", F.try_variant_get(F.col("event_json"), "$.exercise_result.summary.outputFees", "array<variant>")
    ).withColumn("_sender", ca("transfer.sender"))
    outs = F.col("_outs")
    has = F.coalesce(F.array_size(outs), F.lit(0)) > 0
    receivers = F.transform(outs, lambda o: F.coalesce(F.try_variant_get(o, "$.receiver", "string"), F.col("_sender")))
    ratios = F.transform(outs, lambda o: F.try_variant_get(o, "$.receiverFeeRatio", DEC))
    fees = F.transform(outs, lambda o, i: F.try_variant_get(F.get(F.col("_fees"), i), "$", DEC))
    return t.select(
        *ENV, "choice",
        ev("acting_parties", ARR).alias("acting_parties"),
        F.col("_sender").alias("sender"),
        ca("transfer.provider").alias("provider"),
        F.when(has, receivers).alias("receivers"),
        er("summary.senderChangeFee", DEC).alias("sender_change_fee"),
        er("summary.holdingFees", DEC).alias("holding_fees"),
        F.when(has, F.array_size(outs)).cast("bigint").alias("num_outputs"),
        F.when(has, _sum_skip_nulls(ratios)).alias("total_receiver_fee_ratio"),
        F.when(has, _sum_skip_nulls(fees)).alias("total_output_fees"),
        er("summary.amuletPrice", DEC).alias("amulet_price"),
        er("summary.inputAmuletAmount", DEC).alias("input_amulet_amount"),
        er("summary.senderChangeAmount", DEC).alias("sender_change_amount"),
        ca("expectedDso").alias("expected_dso"),
        ca("context.featuredAppRight").alias("featured_app_right"),
        ca("context.openMiningRound").alias("open_mining_round"),
        er("round.number", "bigint").alias("round_number"),
        er("senderChangeAmulet").alias("sender_change_amulet"),
        tx_meta("tx-kind").alias("tx_kind"),
        ev("contract_id").alias("contract_id"),
        "template_id",
        ev("consuming", "boolean").alias("consuming"),
        key_of("fact_transfer_summary_id", "event_id"),
        *audit(ctx),
        raw("exercise_result.summary.balanceChanges").alias("balance_changes"),
        raw("choice_argument.transfer.inputs").alias("inputs"),
        raw("choice_argument.transfer.outputs").alias("outputs"),
        raw("choice_argument.transfer.beneficiaries").alias("beneficiaries"),
        raw("choice_argument.context.issuingMiningRounds").alias("issuing_mining_rounds"),
        raw("choice_argument.context.validatorRights").alias("validator_rights"),
        raw("exercise_result.createdAmulets").alias("created_amulets"),
        raw("exercise_result.meta.values").alias("transfer_meta"),
    )


def fact_balance_changes(events: DataFrame, ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """One row per ``[party, change]`` pair of any event's ``summary.balanceChanges``."""
    changes = F.try_variant_get(F.col("event_json"), "$.exercise_result.summary.balanceChanges", "array<variant>")
    x = events.select(
        *ENV, "choice",
        ev("acting_parties", ARR).alias("acting_parties"),
        er("summary.amuletPrice", DEC).alias("amulet_price"),
        F.explode(changes).alias("p"),
    )
    p = F.col("p")
    party = F.try_variant_get(p, "$[0]", "string")
    return x.select(
        *ENV, "choice", "acting_parties",
        party.alias("party"),
        F.try_variant_get(p, "$[1].changeToHoldingFeesRate", DEC).alias("change_to_holding_fees_rate"),
        F.try_variant_get(p, "$[1].changeToInitialAmountAsOfRoundZero", DEC).alias("change_to_initial_amount"),
        "amulet_price",
        key_of("fact_balance_change_id", "event_id", party),
        *audit(ctx),
    )
