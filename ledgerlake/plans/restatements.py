"""How far published exchange flows were restated by what was loaded later."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.context import DEFAULT_CONTEXT, RunContext, work_dir
from ledgerlake.functions.variant import DEC, get
from ledgerlake.operators.silver import UPDATE_KEY, explode_events, update_document, update_text
from ledgerlake.plans.dimensions import dim_labels, prices_hourly
from ledgerlake.plans.ledger import fact_transfers
from ledgerlake.plans.reports import cex_daily_flows
from ledgerlake.plans.valued import EXCHANGE_LABEL_TYPE, cex_flows, token_transfers_usd
from ledgerlake.sources.tables import chain_slice

_GROUP = ["day", "exchange_name", "direction"]


def published_at(time: str) -> Column:
    """When the flows of a moment's day are published: 24 hours after the day ends."""
    return F.date_add(F.to_date(time), 2).cast("timestamp_ntz")


def _copies(raw: DataFrame) -> DataFrame:
    """The copies of updates that count now (``current``) or counted when their day was published (``published``).

    A copy counts from its load until the next one's, so one pass finds the
    state at every day's own moment.
    """
    order = Window.partitionBy(*UPDATE_KEY).orderBy("inserted_timestamp", update_text(raw))
    copies = raw.withColumn("_next", F.lead("inserted_timestamp").over(order)).withColumn("doc", update_document(raw))
    copies = copies.withColumn("_moment", published_at(get("doc", "$.effective_at", "timestamp_ntz")))
    in_time = (F.col("inserted_timestamp") < F.col("_moment")) & (F.col("_next").isNull() | (F.col("_next") >= F.col("_moment")))
    copies = copies.withColumns({"current": F.col("_next").isNull(), "published": F.coalesce(in_time, F.lit(False))})
    return copies.where("current or published")


def _labels_in_time(labels: DataFrame, ctx: RunContext) -> DataFrame:
    """Exchange labels with the time from which they count, and until when: the first deletion of their address."""
    native = chain_slice(labels, ctx.native_chain)
    gone = native.where("_is_deleted").groupBy("address").agg(F.min("modified_timestamp").alias("live_until"))
    named = native.withColumns({"label": F.col("project_name"), "live_from": F.col("modified_timestamp")})
    return named.join(gone, "address", "left").select("address", "label", "label_type", "live_from", "live_until")


def cex_flow_restatements(raw: DataFrame, prices: DataFrame, labels: DataFrame, ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """Daily exchange flows as first published and as they are now.

    A day is published 24 hours after it ends, from the updates, prices and labels
    loaded until then. Updates that came late or changed, corrected prices and
    changed labels show as a difference.
    """
    work_dir(raw.sparkSession)
    flags = ("current", "published")
    addresses = chain_slice(labels, ctx.native_chain).where(F.col("label_type") == EXCHANGE_LABEL_TYPE).select("address").distinct()
    side = [addresses.select(F.col("address").alias(a), F.lit(True).alias(f"{a}_hit")) for a in ("_s", "_r")]
    transfers = fact_transfers(explode_events(_copies(raw), ctx, keep=flags), ctx, keep=flags)
    transfers = transfers.join(side[0], F.col("sender") == F.col("_s"), "left").join(side[1], F.col("receiver") == F.col("_r"), "left")
    transfers = transfers.where("_s_hit or _r_hit").checkpoint()

    now = token_transfers_usd(transfers.where("current"), prices_hourly(prices, ctx), ctx)
    now = cex_daily_flows(cex_flows(now, dim_labels(labels, ctx)))
    early = prices_hourly(prices.where(F.col("modified_timestamp") < published_at("hour")), ctx)
    then = token_transfers_usd(transfers.where("published"), early, ctx)
    then = cex_daily_flows(cex_flows(then, _labels_in_time(labels, ctx), at=published_at("effective_at")))

    def side_of(flows: DataFrame, name: str) -> DataFrame:
        other = "current" if name == "published" else "published"
        columns = {"outputs": ("n_outputs", "bigint"), "amount": ("total_amount", DEC), "usd": ("total_amount_usd", "double")}
        own = [F.col(c).alias(f"{name}_{k}") for k, (c, _) in columns.items()]
        return flows.select(*_GROUP, *own, *[F.lit(None).cast(t).alias(f"{other}_{k}") for k, (_, t) in columns.items()])

    both = side_of(then, "published").unionByName(side_of(now, "current")).groupBy(*_GROUP)
    measures = [f"{side}_{k}" for k in ("outputs", "amount", "usd") for side in ("published", "current")]
    return both.agg(*[(F.max(m) if m.endswith("usd") else F.coalesce(F.max(m), F.lit(0).cast(DEC if "amount" in m else "bigint"))).alias(m) for m in measures])
