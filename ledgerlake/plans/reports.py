"""Analytical reports over the gold tables.

Every report is a grouped aggregation: Spark combines partial aggregates on
the map side before the shuffle, so a hot group (one exchange, one busy
party) reaches its reducer as one partial row per input partition rather than
as all of its rows. Distinct counts are planned by Spark as a two-level
aggregation keyed by (group, value), which spreads a hot group's values too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.context import DEFAULT_CONTEXT, RunContext
from ledgerlake.functions.exact import dec_sum, midnights_between
from ledgerlake.functions.timefmt import hour_floor, ts_lit
from ledgerlake.operators.silver import latest_per_key
from ledgerlake.plans.common import CREATED, EXERCISED
from ledgerlake.plans.governance import REQUEST_VOTE


def day_of(col: str = "effective_at") -> Column:
    return F.to_date(F.col(col))


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def _event_key() -> Column:
    return F.struct("migration_id", "event_id")


def _earliest(*value_cols: str) -> Column:
    """The row with the least (effective_at, event_id) in the group, as a struct."""
    return F.min(F.struct("effective_at", "event_id", *value_cols))


# ---------------------------------------------------------------- ledger

def contract_lifecycle(events: DataFrame) -> DataFrame:
    """Each created contract: template, creation time, exercises and first archiving exercise.

    One aggregation by ``contract_id``; a heavily exercised contract is
    pre-aggregated per partition before the shuffle.
    """
    is_created = F.col("event_type") == CREATED
    is_exercised = F.col("event_type") == EXERCISED
    first_created = F.min(F.when(is_created, F.struct("effective_at", "event_id", "template_id")))
    first_archive = F.min(F.when(is_exercised & F.col("consuming"), F.struct("effective_at", "event_id", "choice")))
    agg = events.filter(F.col("contract_id").isNotNull()).groupBy("contract_id").agg(
        first_created.alias("c"),
        F.countDistinct(F.when(is_exercised, _event_key())).alias("n_exercises"),
        first_archive.alias("a"),
    )
    return agg.filter(F.col("c").isNotNull()).select(
        "contract_id",
        F.col("c.template_id").alias("template_id"),
        F.col("c.effective_at").alias("created_at"),
        F.col("n_exercises").cast("bigint").alias("n_exercises"),
        F.col("a.effective_at").alias("archived_at"),
        F.col("a.choice").alias("archiving_choice"),
    )


def party_activity_summary(events: DataFrame) -> DataFrame:
    """Per acting party: exercises, distinct choices, first and last activity."""
    x = events.filter(F.col("event_type") == EXERCISED).select(
        "migration_id", "event_id", "choice", "effective_at",
        F.explode(F.array_distinct(F.col("acting_parties"))).alias("party"),
    )
    return x.groupBy("party").agg(
        F.countDistinct(_event_key()).alias("n_exercises"),
        F.countDistinct("choice").alias("n_choices"),
        F.min("effective_at").alias("first_seen"),
        F.max("effective_at").alias("last_seen"),
    )


def update_throughput_hourly(updates: DataFrame) -> DataFrame:
    """Updates, events, empty updates and largest event tree per record-time hour."""
    hour = hour_floor("record_time")
    return updates.groupBy(hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("n_updates"),
        F.sum("event_count").cast("bigint").alias("n_events"),
        _count_if(F.col("event_count") == 0).cast("bigint").alias("n_empty"),
        F.max("event_count").cast("bigint").alias("max_events"),
    )


def choice_mix_daily(events: DataFrame) -> DataFrame:
    """Daily event counts by event type, choice and template entity (template id less its package)."""
    entity = F.expr("substr(template_id, instr(template_id, ':') + 1)")
    return events.groupBy(day_of().alias("day"), "event_type", "choice", entity.alias("template_entity")).agg(
        F.count(F.lit(1)).alias("n_events"),
        _count_if(F.col("is_root_event")).cast("bigint").alias("n_root"),
    )


def approx_active_parties_daily(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct acting parties per day (HyperLogLog++), with the exact exercise count.

    One pass: ``posexplode_outer`` keeps events without parties so that the
    first element of each event counts it once.
    """
    x = events.filter(F.col("event_type") == EXERCISED).select(
        day_of().alias("day"), F.posexplode_outer("acting_parties").alias("pos", "party")
    )
    return x.groupBy("day").agg(
        F.approx_count_distinct("party", rsd).cast("double").alias("active_parties_estimate"),
        _count_if(F.col("pos").isNull() | (F.col("pos") == 0)).cast("bigint").alias("n_exercised"),
    )


# ------------------------------------------------------------- transfers

def daily_transfer_volume(priced: DataFrame) -> DataFrame:
    """Daily transfers, outputs, distinct senders and receivers, native and USD volume."""
    return priced.groupBy(day_of().alias("day")).agg(
        F.countDistinct("migration_id", "event_id").alias("n_transfers"),
        F.count(F.lit(1)).alias("n_outputs"),
        F.countDistinct("sender").alias("n_senders"),
        F.countDistinct("receiver").alias("n_receivers"),
        dec_sum("amount").alias("total_amount"),
        F.sum("amount_usd").alias("total_amount_usd"),
        (_count_if(F.col("price").isNotNull()) / F.count(F.lit(1))).cast("double").alias("priced_share"),
    )


def daily_fees(summary: DataFrame) -> DataFrame:
    """Fees paid in transfers per day (exact sums)."""
    return summary.groupBy(day_of().alias("day")).agg(
        F.count(F.lit(1)).alias("n_transfers"),
        dec_sum("sender_change_fee").alias("sender_change_fees"),
        dec_sum("holding_fees").alias("holding_fees"),
        dec_sum("total_output_fees").alias("output_fees"),
    )


def cex_daily_flows(flows: DataFrame) -> DataFrame:
    """USD and native amounts per day, exchange and direction."""
    return flows.groupBy(day_of().alias("day"), "exchange_name", "direction").agg(
        F.count(F.lit(1)).alias("n_outputs"),
        dec_sum("amount").alias("total_amount"),
        F.sum("amount_usd").alias("total_amount_usd"),
        _count_if(F.col("amount_usd").isNull()).cast("bigint").alias("unpriced_outputs"),
    )


def missing_price_hours(priced: DataFrame) -> DataFrame:
    """Hours with transfers but no native price."""
    hour = hour_floor("effective_at")
    return priced.filter(F.col("price").isNull()).groupBy(hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("n_outputs"), dec_sum("amount").alias("total_amount")
    )


def top_receivers_usd(priced: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` receivers of the most USD value (self-transfers excluded); a distributed top-k."""
    per = priced.filter(F.col("amount_usd").isNotNull() & (F.col("receiver") != F.col("sender"))).groupBy("receiver").agg(
        F.sum("amount_usd").alias("total_usd"), F.count(F.lit(1)).alias("n_outputs")
    )
    order = [F.col("total_usd").desc(), F.col("receiver").asc()]
    top = per.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "receiver", "total_usd", "n_outputs"
    )


def volume_by_label_type(priced: DataFrame, labels: DataFrame) -> DataFrame:
    """Volume sent and received per label type of the party; unlabelled parties form a NULL group."""
    types = labels.select("address", "label_type").distinct()

    def side(name: str, party: str) -> DataFrame:
        t = types.select(F.col("address").alias("_addr"), "label_type")
        j = priced.select(party, "amount", "amount_usd").join(t, F.col(party) == F.col("_addr"), "left")
        return j.select(F.lit(name).alias("side"), "label_type", "amount", "amount_usd")

    both = side("sent", "sender").unionByName(side("received", "receiver"))
    return both.groupBy("side", "label_type").agg(
        F.count(F.lit(1)).alias("n_outputs"),
        dec_sum("amount").alias("total_amount"),
        F.sum("amount_usd").alias("total_usd"),
    )


def party_net_balance_change(changes: DataFrame) -> DataFrame:
    """Net change of each party's holdings from reported balance changes (exact sums)."""
    return changes.groupBy("party").agg(
        F.count(F.lit(1)).alias("n_changes"),
        dec_sum("change_to_initial_amount").alias("net_initial_amount_change"),
        dec_sum("change_to_holding_fees_rate").alias("net_holding_fee_rate_change"),
        F.min("effective_at").alias("first_change_at"),
        F.max("effective_at").alias("last_change_at"),
    )


def daily_price_ohlc(prices_hourly: DataFrame) -> DataFrame:
    """Daily open, high, low, close of the hourly native price, with coverage counts."""
    return prices_hourly.groupBy(F.to_date("hour").alias("day")).agg(
        F.min(F.struct("hour", "price")).getField("price").alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max(F.struct("hour", "price")).getField("price").alias("close"),
        F.count(F.lit(1)).alias("n_hours"),
        _count_if(F.col("is_imputed")).cast("bigint").alias("n_imputed"),
        _count_if(F.col("is_deprecated")).cast("bigint").alias("n_deprecated"),
    )


# ----------------------------------------------------- rounds and rewards

def round_issuance_timeline(opens: DataFrame, closes: DataFrame) -> DataFrame:
    """One line per mining round joining its earliest issuing and summarizing contracts.

    Both sides are aggregated by round first, so the outer join meets two
    inputs already partitioned on the join key.
    """
    o = opens.groupBy("round_number").agg(
        F.count(F.lit(1)).alias("n_issuing"),
        _earliest("opens_at", "target_closes_at", "issuance_per_validator_coupon").alias("o"),
    )
    c = closes.groupBy("round_number").agg(
        F.count(F.lit(1)).alias("n_summarizing"),
        _earliest("amulet_price_usd", "tick_duration_microseconds").alias("c"),
    )
    j = o.join(c, "round_number", "full_outer")
    return j.select(
        "round_number",
        F.coalesce("n_issuing", F.lit(0)).cast("bigint").alias("n_issuing"),
        F.coalesce("n_summarizing", F.lit(0)).cast("bigint").alias("n_summarizing"),
        F.col("o.opens_at").alias("opens_at"),
        F.col("o.target_closes_at").alias("target_closes_at"),
        F.col("o.issuance_per_validator_coupon").alias("issuance_per_validator_coupon"),
        F.col("c.amulet_price_usd").alias("amulet_price_usd"),
        F.col("c.tick_duration_microseconds").alias("tick_duration_microseconds"),
    )


def validator_rewards_by_round(rewards: DataFrame) -> DataFrame:
    """Gross, burned and net validator rewards per issuing round and validator."""
    return rewards.groupBy("mining_round", "validator_party").agg(
        F.count(F.lit(1)).alias("n_rewards"),
        dec_sum("reward_amount").alias("total_reward"),
        dec_sum("burned_amount").alias("total_burned"),
        dec_sum("net_reward_amount").alias("total_net"),
        _count_if(F.col("burned_amount").isNull()).cast("bigint").alias("n_without_burn"),
    )


def app_rewards_by_provider_round(coupons: DataFrame) -> DataFrame:
    """Coupons issued per round, provider and featured status."""
    return coupons.groupBy("round_number", "app_provider", "is_featured_app").agg(
        F.count(F.lit(1)).alias("n_coupons"),
        dec_sum("coupon_amount").alias("total_coupon_amount"),
        F.countDistinct("beneficiary").alias("n_beneficiaries"),
    )


def expired_app_rewards_daily(app_rewards: DataFrame) -> DataFrame:
    """Reward value forgone through coupon expiry per day and featured status."""
    return app_rewards.groupBy(day_of().alias("day"), "is_featured_app").agg(
        F.count(F.lit(1)).alias("n_expired"), dec_sum("reward_amount").alias("total_expired")
    )


# ----------------------------------------------------------------- locks

def lock_expiry_schedule(lifecycle: DataFrame) -> DataFrame:
    """Amount still locked that expires on each day (locks with status ``locked``)."""
    return lifecycle.filter(F.col("lock_status") == "locked").groupBy(F.to_date("lock_expires_at").alias("expiry_day")).agg(
        F.count(F.lit(1)).alias("n_locks"),
        dec_sum("locked_amount").alias("locked_amount"),
        F.countDistinct("amulet_owner").alias("n_owners"),
    )


def lock_status_summary(lifecycle: DataFrame) -> DataFrame:
    """Counts, locked value and typical durations per lock status."""
    return lifecycle.groupBy("lock_status").agg(
        F.count(F.lit(1)).alias("n_rows"),
        dec_sum("locked_amount").alias("total_locked_amount"),
        F.avg("days_locked_before_unlock").cast("double").alias("avg_days_before_unlock"),
        _count_if(F.col("was_unlocked_after_expiry")).cast("bigint").alias("n_unlocked_after_expiry"),
    )


def unlocks_daily(unlocks: DataFrame) -> DataFrame:
    """Lock releases per day and action: releases, distinct locks, amount returned, releases without an amulet."""
    return unlocks.groupBy(day_of().alias("day"), "unlock_action").agg(
        F.count(F.lit(1)).alias("n_unlocks"),
        F.countDistinct("locked_amulet_contract_id").alias("n_locks"),
        dec_sum("unlocked_amount").alias("unlocked_amount"),
        _count_if(F.col("created_amulet_contract_id").isNull()).cast("bigint").alias("n_without_amulet"),
    )


def locked_amount_by_holder(lifecycle: DataFrame) -> DataFrame:
    """Amulet still locked per lock holder (status ``locked``), with the next expiry.

    A lock with several holders counts once for each distinct holder.
    """
    held = lifecycle.filter(F.col("lock_status") == "locked").select(
        F.explode(F.array_distinct("lock_holders")).alias("holder"), "locked_amount", "lock_expires_at"
    )
    return held.groupBy("holder").agg(
        F.count(F.lit(1)).alias("n_locks"),
        dec_sum("locked_amount").alias("locked_amount"),
        F.min("lock_expires_at").alias("next_expiry"),
    )


# ------------------------------------------------------------ governance

def validator_liveness_daily(activity: DataFrame) -> DataFrame:
    """Reports and distinct reporting validators per day and validator type."""
    return activity.groupBy(day_of().alias("day"), "validator_type").agg(
        F.count(F.lit(1)).alias("n_reports"), F.countDistinct("validator_party").alias("n_validators")
    )


def onboarding_funnel_monthly(
    requests: DataFrame, onboardings: DataFrame, expirations: DataFrame, offboardings: DataFrame
) -> DataFrame:
    """Requests, confirmations, validator onboardings, expiries and offboardings per month."""
    month = F.trunc(F.col("effective_at"), "month")

    def tagged(df: DataFrame, kind: Column) -> DataFrame:
        return df.select(month.alias("month"), kind.alias("kind"))

    steps = (
        tagged(requests, F.lit("request"))
        .unionByName(tagged(onboardings, F.col("onboarding_type")))
        .unionByName(tagged(expirations, F.lit("expired")))
        .unionByName(tagged(offboardings, F.lit("offboarded")))
    )
    k = F.col("kind")
    return steps.groupBy("month").agg(
        _count_if(k == "request").cast("bigint").alias("n_requests"),
        _count_if(k == "super_validator").cast("bigint").alias("n_sv_confirmed"),
        _count_if(k == "validator").cast("bigint").alias("n_validators_onboarded"),
        _count_if(k == "expired").cast("bigint").alias("n_expired"),
        _count_if(k == "offboarded").cast("bigint").alias("n_offboarded"),
    )


def vote_participation_by_sv(votes: DataFrame) -> DataFrame:
    """Ballots per super validator and how they voted; a ballot repeated by the join counts once."""
    ballot = _event_key()
    return votes.filter(F.col("sv").isNotNull()).groupBy("sv").agg(
        F.countDistinct(ballot).alias("n_ballots"),
        F.countDistinct(F.when(F.col("accept") == F.lit(True), ballot)).alias("n_accept"),
        F.countDistinct(F.when(F.col("accept") == F.lit(False), ballot)).alias("n_reject"),
        F.countDistinct(F.when(F.col("accept").isNull(), ballot)).alias("n_no_answer"),
        F.countDistinct(F.when(F.col("choice") == REQUEST_VOTE, ballot)).alias("n_requests_opened"),
    )


def governance_outcomes_by_action(results: DataFrame) -> DataFrame:
    """Closed votes per proposed action and outcome, with average support."""
    return results.groupBy("action", "dso_action", "amulet_rules_action", "outcome").agg(
        F.count(F.lit(1)).alias("n_closed"),
        F.avg("accept_votes").cast("double").alias("avg_accept_votes"),
        F.avg("reject_votes").cast("double").alias("avg_reject_votes"),
        _count_if(F.coalesce(F.col("total_votes_cast"), F.lit(0)) == 0).cast("bigint").alias("n_without_votes"),
    )


def ingest_lag(status: DataFrame, opens: DataFrame) -> DataFrame:
    """Latest round reported by the service against the newest round loaded (two one-row aggregates)."""
    reported = status.select(F.col("latest_round"))
    loaded = opens.agg(F.max("round_number").alias("newest_loaded_round"))
    both = reported.unionByName(loaded, allowMissingColumns=True).agg(
        F.max("latest_round").alias("latest_round"), F.max("newest_loaded_round").alias("newest_loaded_round")
    )
    return both.select(
        "latest_round", "newest_loaded_round", (F.col("latest_round") - F.col("newest_loaded_round")).alias("rounds_behind")
    )


# ----------------------------------------------------------------- feed

def late_arrival_report(raw: DataFrame) -> DataFrame:
    """Per record day: updates, those first loaded over 24 hours late, and the longest delay in hours."""
    per_key = raw.groupBy("update_id", "migration_id").agg(
        F.min("record_time").alias("record_time"), F.min("inserted_timestamp").alias("first_load")
    )
    delay_s = F.timestamp_diff("MICROSECOND", F.col("record_time"), F.col("first_load"))
    return per_key.groupBy(F.to_date("record_time").alias("record_day")).agg(
        F.count(F.lit(1)).alias("n_updates"),
        _count_if(delay_s > F.lit(24 * 3600 * 1_000_000)).cast("bigint").alias("n_late_24h"),
        (F.max(delay_s) / F.lit(3600 * 1_000_000)).cast("double").alias("max_delay_hours"),
    )


def duplicate_deliveries(raw: DataFrame) -> DataFrame:
    """Updates delivered more than once: copies, distinct payloads, runs, first and last load."""
    return raw.groupBy("update_id", "migration_id").agg(
        F.count(F.lit(1)).alias("n_deliveries"),
        F.countDistinct("update_json").alias("n_payloads"),
        F.countDistinct("_invocation_id").alias("n_runs"),
        F.min("inserted_timestamp").alias("first_inserted"),
        F.max("inserted_timestamp").alias("last_inserted"),
    ).filter(F.col("n_deliveries") > 1)


def validator_uptime(activity: DataFrame) -> DataFrame:
    """Per validator: days with a report since its first one, and its longest run of days without any.

    A validator that has gone silent has an outage that still runs, up to the last day of
    the feed. Reports are reduced to one row per validator and day before days are compared.
    """
    days = activity.where(F.col("validator_party").isNotNull()).select("validator_party", day_of().alias("day")).distinct()
    last = activity.agg(F.max(day_of()).alias("last_feed_day"))
    following = F.lead("day").over(Window.partitionBy("validator_party").orderBy("day"))
    days = days.crossJoin(F.broadcast(last)).withColumn("_next", F.coalesce(following, F.date_add("last_feed_day", 1)))
    silent = (F.datediff("_next", "day") - 1).cast("bigint")
    outage = F.max(F.when(silent > 0, F.struct(silent.alias("days"), F.date_add("day", 1).alias("start"))))
    found = days.groupBy("validator_party").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        (F.datediff(F.max("last_feed_day"), F.min("day")) + 1).cast("bigint").alias("n_days"),
        F.count("*").alias("n_active_days"),
        outage.alias("_outage"),
    )
    return found.select(
        "validator_party", "first_day", "last_day", "n_days", "n_active_days",
        (F.col("n_active_days") / F.col("n_days")).alias("uptime"),
        F.coalesce("_outage.days", F.lit(0).cast("bigint")).alias("longest_outage_days"),
        F.col("_outage.start").alias("longest_outage_start"),
    )


def proposal_lifecycle(requests: DataFrame, ballots: DataFrame, results: DataFrame, ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """Each governance proposal with its current tally, outcome and status as of ``ctx.as_of``.

    Of a voter's ballots on a proposal only the latest counts. A proposal without a
    result is overdue once its time to vote is over.
    """
    as_of = ts_lit(ctx.as_of)
    asked = latest_per_key(
        requests.where(F.col("vote_request_cid").isNotNull()), ["vote_request_cid"],
        [F.asc("effective_at"), F.desc("migration_id"), F.desc("update_id")],
    )
    timeout = F.make_dt_interval(secs=(F.col("vote_timeout_microseconds").cast("decimal(20,0)") / 1_000_000).cast("decimal(18,6)"))
    asked = asked.select(
        "vote_request_cid", "requester", "action", "dso_action", "amulet_rules_action",
        F.col("effective_at").alias("requested_at"), (F.col("effective_at") + timeout).alias("vote_before"),
    )
    counted = latest_per_key(
        ballots.where(F.col("sv").isNotNull() & F.col("tracking_cid").isNotNull()), ["tracking_cid", "sv"],
        [F.desc("effective_at"), F.desc("event_id"), F.desc("migration_id")],
    )
    tally = counted.groupBy(F.col("tracking_cid").alias("vote_request_cid")).agg(
        F.count("*").alias("n_voters"), _count_if(F.col("accept")).alias("n_accept"), _count_if(~F.col("accept")).alias("n_reject"),
    )
    closed = latest_per_key(
        results.withColumn("vote_request_cid", F.coalesce("tracking_cid", "request_cid")), ["vote_request_cid"],
        [F.asc_nulls_last("completed_at"), F.asc("event_id"), F.desc("migration_id")],
    ).select("vote_request_cid", "outcome", F.col("completed_at").alias("closed_at"), F.lit(True).alias("_closed"))
    none = F.lit(0).cast("bigint")
    return asked.join(tally, "vote_request_cid", "left").join(closed, "vote_request_cid", "left").select(
        *asked.columns,
        *(F.coalesce(c, none).alias(c) for c in ("n_voters", "n_accept", "n_reject")),
        "outcome", "closed_at",
        F.when(F.col("_closed"), "closed").when(F.col("vote_before") < as_of, "overdue").otherwise("open").alias("status"),
        midnights_between("requested_at", F.coalesce(F.col("closed_at"), as_of)).alias("days_open"),
    )
