"""Where money went: account statements, earnings of applications, and traces of exchange withdrawals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.context import work_dir
from ledgerlake.functions.timefmt import hour_floor
from ledgerlake.functions.variant import DEC
from ledgerlake.operators.incremental import write_table
from ledgerlake.operators.silver import latest_per_key
from ledgerlake.plans.valued import exchange_labels

#: Folders that stored statements are dealt into by party.
STATEMENT_PARTS = 64


def party_statements(transfers: DataFrame) -> DataFrame:
    """Every transfer output as a line of its sender and of its receiver, with the party's running total.

    A repeated output counts once, from the latest migration. Totals are exact: whole
    hours of a party are summed first, and lines are added up only within their hour,
    so a party with most of all lines is spread over tasks.
    """
    outputs = latest_per_key(transfers, ["event_id", "output_index"], [F.desc("migration_id"), F.desc("update_id")])
    same = F.col("sender") == F.col("receiver")

    def side(party: str, direction: str, other: str, change: Column) -> Column:
        return F.struct(F.col(party).alias("party"), F.lit(direction).alias("direction"), F.col(other).alias("counterparty"), change.cast(DEC).alias("change"))

    both = F.array(side("sender", "out", "receiver", -F.col("amount")), side("receiver", "in", "sender", F.col("amount")))
    own = F.array(side("sender", "self", "receiver", F.lit(0)))
    lines = outputs.select("effective_at", "event_id", "output_index", F.explode(F.when(same, own).otherwise(both)).alias("line"))
    lines = lines.select("line.party", "effective_at", "event_id", "output_index", "line.direction", "line.counterparty", "line.change")
    lines = lines.where(F.col("party").isNotNull()).withColumn("_hour", hour_floor("effective_at"))
    earlier = Window.partitionBy("party").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = lines.groupBy("party", "_hour").agg(F.sum("change").alias("_sum"))
    hours = hours.select("party", "_hour", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).cast("decimal(37,10)").alias("_before"))
    within = Window.partitionBy("party", "_hour").orderBy("effective_at", "event_id", "output_index").rowsBetween(Window.unboundedPreceding, 0)
    hours = hours.select(F.col("party").alias("_party"), F.col("_hour").alias("_at"), "_before")
    total = F.col("_before") + F.sum("change").over(within).cast("decimal(37,10)")
    matched = lines.join(hours, (F.col("party") == F.col("_party")) & F.col("_hour").eqNullSafe(F.col("_at")))
    return matched.withColumn("running_total", total.cast(DEC)).drop("_hour", "_party", "_at", "_before")


def _part(party: Column) -> Column:
    return F.pmod(F.xxhash64(party), F.lit(STATEMENT_PARTS)).cast("int")


def write_statements(spark: SparkSession, statements: DataFrame, path: str) -> DataFrame:
    """Store statements so that `read_statement` finds one party's lines without reading the rest."""
    laid_out = statements.withColumn("party_part", _part(F.col("party")))
    write_table(laid_out, path, "party_part", ["party", "effective_at", "event_id", "output_index"], bloom_columns=("party",))
    return spark.read.schema(laid_out.schema).parquet(path).drop("party_part")


def read_statement(spark: SparkSession, path: str, party: str) -> DataFrame:
    """One party's lines: only its folder is opened, and there only the row groups that may hold it."""
    part = spark.range(1).select(_part(F.lit(party))).first()[0]
    return spark.read.parquet(path).where((F.col("party_part") == part) & (F.col("party") == party)).drop("party_part")


def _product(a: str, b: str) -> Column:
    """The exact product of two amounts with 10 fraction digits, at 20: whole and fraction parts are multiplied apart."""
    whole = [F.floor(F.col(c)).cast("decimal(18,0)") for c in (a, b)]
    part = [(F.col(c).cast("decimal(37,10)") - n).cast("decimal(10,10)") for c, n in zip((a, b), whole, strict=True)]
    ones = (whole[0] * whole[1]).cast("decimal(36,20)")
    mixed = (whole[0] * part[1] + part[0] * whole[1]).cast("decimal(36,20)")
    return (ones + mixed + (part[0] * part[1]).cast("decimal(36,20)")).cast("decimal(38,20)")


def app_earnings_monthly(coupons: DataFrame, rounds: DataFrame, expired: DataFrame) -> DataFrame:
    """Reward coupons per month and application provider, valued at their round's issuance rate: earned, and lost to expiry.

    A repeated coupon counts once, from the latest migration; a repeated round has the
    rates that it was first opened with. Sums are exact and rounded once.
    """
    coupon = F.coalesce("coupon_contract_id", F.concat(F.lit("event "), F.col("event_id")))
    coupons = latest_per_key(coupons.withColumn("_coupon", coupon), ["_coupon"], [F.desc("migration_id"), F.desc("update_id")])
    rates = latest_per_key(rounds.where(F.col("round_number").isNotNull()), ["round_number"], [F.asc("effective_at"), F.asc("event_id")])
    rates = rates.select("round_number", "issuance_per_featured_app_coupon", "issuance_per_unfeatured_app_coupon")
    gone = expired.select(F.col("contract_id").alias("_gone")).distinct()
    featured = F.coalesce("is_featured_app", F.lit(False))
    valued = (
        coupons.join(rates, "round_number", "left")
        .join(gone, F.col("coupon_contract_id") == F.col("_gone"), "left")
        .withColumn("_rate", F.when(featured, F.col("issuance_per_featured_app_coupon")).otherwise(F.col("issuance_per_unfeatured_app_coupon")))
        .select(
            F.trunc(F.to_date("effective_at"), "month").alias("month"),
            "app_provider",
            F.col("_gone").isNotNull().alias("lost"),
            _product("coupon_amount", "_rate").alias("value"),
        )
    )

    def total(lost: bool) -> Column:
        return F.round(F.coalesce(F.sum(F.when(F.col("lost") == lost, F.col("value"))), F.lit(0).cast("decimal(38,20)")), 10).cast(DEC)

    return valued.groupBy("month", "app_provider").agg(
        F.count("*").alias("n_coupons"),
        F.count_if("lost").alias("n_expired"),
        F.count_if(F.col("value").isNull()).alias("n_unvalued"),
        total(False).alias("earned_amount"),
        total(True).alias("lost_amount"),
    )


def exchange_fund_trace(transfers: DataFrame, labels: DataFrame) -> DataFrame:
    """Every party that funds withdrawn from an exchange can have reached: in how many hops at least, and when first.

    Each round follows the transfers of the parties reached earlier than ever before by
    one more hop, and keeps the earliest arrival. Later arrivals over more hops lead
    nowhere that isn't known already, so they are not followed. It ends when no
    party is reached earlier. Funds that enter any exchange are not followed.
    """
    work_dir(transfers.sparkSession)
    exchanges = exchange_labels(labels).distinct()
    addresses = exchanges.select("address").distinct()
    moves = transfers.where("amount > 0 and sender is not null and receiver is not null and effective_at is not null")
    moves = moves.select("sender", "receiver", F.col("effective_at").alias("at")).distinct()
    moves = moves.join(addresses.withColumnRenamed("address", "receiver"), "receiver", "left_anti").checkpoint()
    first = moves.join(exchanges.withColumnRenamed("address", "sender"), "sender").groupBy("name", F.col("receiver").alias("party")).agg(F.min("at").alias("at"))
    reached = first.select("name", "party", F.lit(1).alias("hops"), "at", F.lit(True).alias("fresh")).checkpoint()
    hops = 1
    while not (fresh := reached.where("fresh")).isEmpty():
        hops += 1
        start = fresh.select("name", F.col("party").alias("sender"), F.col("at").alias("since"))
        further = moves.join(start, "sender").where("at > since").groupBy("name", F.col("receiver").alias("party")).agg(F.min("at").alias("at"))
        known = reached.select("name", "party", "hops", "at", F.lit(False).alias("new"))
        both = known.union(further.select("name", "party", F.lit(hops), "at", F.lit(True)))
        before = F.min(F.when(~F.col("new"), F.col("at")))
        earlier = F.coalesce(F.min(F.when(F.col("new"), F.col("at"))) < before, before.isNull())
        reached = both.groupBy("name", "party").agg(F.min("hops").alias("hops"), F.min("at").alias("at"), F.coalesce(earlier, F.lit(False)).alias("fresh"))
        reached = reached.checkpoint()
    return reached.select(F.col("name").alias("exchange_name"), "party", "hops", F.col("at").alias("reached_at"))


def exchange_deposit_wallets(transfers: DataFrame, labels: DataFrame) -> DataFrame:
    """Unlabelled parties that receive transfers and send only to addresses of one exchange.

    A repeated output counts once, from the latest migration. Labelled parties, the
    busiest of all, leave before anything is grouped by party.
    """
    outputs = latest_per_key(transfers, ["event_id", "output_index"], [F.desc("migration_id"), F.desc("update_id")])
    outputs = outputs.where("amount > 0 and sender <> receiver")
    exchanges = exchange_labels(labels).groupBy("address").agg(F.min("name").alias("name"), F.lit(True).alias("hit"))
    outputs = outputs.join(exchanges, F.col("receiver") == F.col("address"), "left")
    sent = F.struct(F.col("sender").alias("party"), F.lit(None).cast("string").alias("depositor"))
    received = F.struct(F.col("receiver").alias("party"), F.col("sender").alias("depositor"))
    lines = outputs.select("effective_at", "amount", "name", "hit", F.explode(F.array(sent, received)).alias("line"))
    lines = lines.select("line.*", "effective_at", "amount", "name", "hit")
    lines = lines.join(labels.select(F.col("address").alias("party")).distinct(), "party", "left_anti")
    out = F.col("depositor").isNull()

    def of_sent(column: str) -> Column:
        return F.when(out, F.col(column))

    parties = lines.groupBy("party").agg(
        F.min(of_sent("name")).alias("exchange_name"),
        F.count_distinct("depositor").alias("n_depositors"),
        F.sum(F.when(~out, F.col("amount"))).cast(DEC).alias("received_amount"),
        F.sum(of_sent("amount")).cast(DEC).alias("forwarded_amount"),
        F.min(of_sent("effective_at")).alias("first_forwarded_at"),
        F.max(of_sent("effective_at")).alias("last_forwarded_at"),
        F.max(of_sent("name")).alias("_last_name"),
        F.count_if(out).alias("_sent"),
        F.count_if(out & F.col("hit").isNotNull()).alias("_to_exchanges"),
        F.count(of_sent("name")).alias("_named"),
    )
    one = (F.col("_named") == 0) | ((F.col("_named") == F.col("_sent")) & (F.col("exchange_name") == F.col("_last_name")))
    wallets = parties.where((F.col("n_depositors") > 0) & (F.col("_sent") > 0) & (F.col("_to_exchanges") == F.col("_sent")) & one)
    return wallets.drop("_last_name", "_sent", "_to_exchanges", "_named")
