"""Transfers valued in USD, and flows to and from centralised exchanges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.context import DEFAULT_CONTEXT, RunContext
from ledgerlake.functions.timefmt import hour_floor, ts_lit

EXCHANGE_LABEL_TYPE = "cex"
DIRECTIONS = ("deposit", "withdrawal", "internal_transfer", "inter_exchange_transfer")


def token_transfers_usd(transfers: DataFrame, prices: DataFrame, ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """Each transfer output valued at the native price of its exact hour (no nearest-price fill).

    The price table has one row per hour of the feed, so Spark can broadcast it
    and leave the transfers where they are.
    """
    p = prices.select(F.col("hour").alias("_hour"), "price", "symbol", "decimals")
    hour = hour_floor("effective_at")
    j = transfers.withColumn("_t_hour", hour).join(p, F.col("_t_hour") == F.col("_hour"), "left")
    return j.select(
        "update_id", "migration_id", "record_time", "effective_at", "event_id", "event_index", "choice",
        "output_index", "sender", "provider", "receiver",
        F.col("amount").alias("amount_raw"),
        "amount",
        F.round(F.col("amount").cast("double") * F.col("price"), 2).alias("amount_usd"),
        "price", "symbol", "decimals",
        F.lit(True).alias("token_is_verified"),
        "receiver_fee_ratio", "lock", "tx_kind",
        F.col("fact_transfer_id").alias("ez_token_transfers_id"),
        ts_lit(ctx.run_ts).alias("inserted_timestamp"),
        ts_lit(ctx.run_ts).alias("modified_timestamp"),
    )


def exchange_labels(labels: DataFrame, *further: str) -> DataFrame:
    """Exchange addresses and names from the label dimension (exact ``label_type`` match)."""
    return labels.filter(F.col("label_type") == EXCHANGE_LABEL_TYPE).select("address", F.col("label").alias("name"), *further)


def cex_flows(priced: DataFrame, labels: DataFrame, at: Column | None = None) -> DataFrame:
    """Priced transfers touching an exchange address, with exchange name and direction.

    The exchange labels are joined twice (sender, receiver) as broadcast
    dimensions, so a hot exchange address never skews a shuffle partition.
    With ``at``, a transfer sees the labels of that moment: those with
    ``live_from`` before it and ``live_until``, if any, not before it.
    """
    ex = exchange_labels(labels) if at is None else exchange_labels(labels, "live_from", "live_until")

    def side(party: str, p: str) -> tuple[DataFrame, Column]:
        named = ex.select(F.lit(True).alias(f"{p}_hit"), *[F.col(c).alias(f"{p}_{c}") for c in ex.columns])
        match = F.col(party) == F.col(f"{p}_address")
        if at is not None:
            match = match & (F.col(f"{p}_live_from") < at) & (F.col(f"{p}_live_until").isNull() | (F.col(f"{p}_live_until") >= at))
        return named, match

    j = priced.join(*side("sender", "_s"), "left").join(*side("receiver", "_r"), "left")
    j = j.filter(F.col("_s_hit").isNotNull() | F.col("_r_hit").isNotNull())
    sh, rh = F.col("_s_hit").isNotNull(), F.col("_r_hit").isNotNull()
    sn, rn = F.col("_s_name"), F.col("_r_name")
    direction = (
        F.when(sh & ~rh, "withdrawal")
        .when(rh & ~sh, "deposit")
        .when(sn.isNull() | rn.isNull(), F.lit(None))
        .when(sn == rn, "internal_transfer")
        .otherwise("inter_exchange_transfer")
    )
    out = j.withColumn("exchange_name", F.coalesce(sn, rn)).withColumn("direction", direction)
    out = out.withColumn(
        "inter_exchange_transfer_receiving_exchange", F.when(F.col("direction") == "inter_exchange_transfer", rn)
    )
    return out.select(*priced.columns, "exchange_name", "direction", "inter_exchange_transfer_receiving_exchange")
