"""Price, asset and label dimensions of the native chain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.context import DEFAULT_CONTEXT, RunContext
from ledgerlake.functions.keys import key_timestamp, surrogate_key
from ledgerlake.functions.timefmt import ts_lit
from ledgerlake.operators.incremental import apply_tombstones
from ledgerlake.operators.silver import latest_per_key
from ledgerlake.sources.tables import chain_slice


def _audit(ctx: RunContext):
    return [ts_lit(ctx.run_ts).alias("inserted_timestamp"), ts_lit(ctx.run_ts).alias("modified_timestamp")]


def prices_hourly(prices: DataFrame, ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """One native price per hour: the latest-modified row of the hour, whatever its symbol.

    Ties go to the greater price, then the greater symbol. ``token_address``
    is NULL for the native token, so the id hashes the hour alone.
    """
    native = chain_slice(prices, ctx.native_chain)
    latest = latest_per_key(
        native, ["hour"], [F.col("modified_timestamp").desc(), F.col("price").desc(), F.col("symbol").desc()]
    )
    token_address = F.lit(None).cast("string")
    return latest.select(
        "hour",
        token_address.alias("token_address"),
        "symbol", "name", "decimals",
        F.col("price").cast("double").alias("price"),
        "blockchain",
        F.lit(True).alias("is_native"),
        "is_deprecated", "is_imputed",
        F.lit(True).alias("token_is_verified"),
        surrogate_key(token_address, key_timestamp("hour")).alias("ez_prices_hourly_id"),
        *_audit(ctx),
    )


def asset_metadata(assets: DataFrame, ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """Native-chain asset descriptions, every version kept, flagged native and verified."""
    token_address = F.lit(None).cast("string")
    return chain_slice(assets, ctx.native_chain).select(
        token_address.alias("token_address"),
        "asset_id", "symbol", "name", "decimals", "blockchain",
        F.lit(True).alias("is_native"),
        "is_deprecated",
        F.lit(True).alias("token_is_verified"),
        surrogate_key(token_address).alias("ez_asset_metadata_id"),
        *_audit(ctx),
    )


def dim_labels(labels: DataFrame, ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """Current native-chain labels, less every address that any native row flags deleted."""
    native = chain_slice(labels, ctx.native_chain)
    live = apply_tombstones(native, native, "address", "_is_deleted")
    return live.select(
        "blockchain", "creator", "address", "label_type", "label_subtype",
        F.col("project_name").alias("label"),
        "address_name",
        F.col("labels_combined_id").alias("dim_labels_id"),
        "inserted_timestamp", "modified_timestamp",
    )
