"""The history of each validator as a series of terms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.context import DEFAULT_CONTEXT, RunContext
from ledgerlake.functions.exact import midnights_between
from ledgerlake.functions.timefmt import ts_lit

REQUESTED, EXPIRED, ONBOARDED, OFFBOARDED = "requested", "expired", "onboarded", "offboarded"


def _steps(events: DataFrame, party: str, step: str, **details: str) -> DataFrame:
    """Governance events as steps of a party, with the named details."""
    columns = [F.col(party).alias("validator_party"), F.lit(step).alias("step"), F.col("effective_at").alias("at"), "event_id"]
    return events.select(*columns, *(F.col(column).alias(name) for name, column in details.items()))


def validator_onboarding_lifecycle(
    requests: DataFrame,
    onboardings: DataFrame,
    expirations: DataFrame,
    offboardings: DataFrame,
    ctx: RunContext = DEFAULT_CONTEXT,
) -> DataFrame:
    """One row per term of a validator, from its request to its onboarding, expiry or offboarding.

    A party's steps are put in order of time. A term begins with a request or an
    onboarding that follows an onboarding, an expiry or an offboarding; several
    requests in a row belong to one term. So a party that returns has a new term, and
    every onboarding is in exactly one. An expired request ends its term only if no
    onboarding came of it. The last term of each party is the current one.
    """
    asked = requests.select(F.col("onboarding_request_contract_id").alias("request"), F.col("candidate_party").alias("party")).distinct()
    lapsed = expirations.join(asked, expirations["onboarding_request_contract_id"] == asked["request"])
    steps = _steps(requests, "candidate_party", REQUESTED, name="candidate_name", sponsor="sponsor")
    for more in (
        _steps(onboardings, "validator_party", ONBOARDED, name="validator_name", sponsor="sponsor", kind="onboarding_type", weight="sv_reward_weight"),
        _steps(lapsed, "party", EXPIRED, expiration_type="expiration_type"),
        _steps(offboardings, "offboarded_sv_party", OFFBOARDED),
    ):
        steps = steps.unionByName(more, allowMissingColumns=True)
    rank = F.array_position(F.array(*map(F.lit, (OFFBOARDED, REQUESTED, EXPIRED, ONBOARDED))), F.col("step"))
    in_order = Window.partitionBy("validator_party").orderBy("at", rank, "event_id")
    before = F.lag("step").over(in_order)
    begins = F.col("step").isin(REQUESTED, ONBOARDED) & before.isin(ONBOARDED, EXPIRED, OFFBOARDED)
    steps = steps.where(F.col("validator_party").isNotNull()).withColumn("begins", F.coalesce(begins, F.lit(False)).cast("int"))
    steps = steps.withColumn("term", F.sum("begins").over(in_order) + 1)

    def first(step: str, column: str) -> Column:
        return F.min_by(F.when(F.col("step") == step, F.col(column)), F.when(F.col("step") == step, F.struct("at", "event_id")))

    terms = steps.groupBy("validator_party", "term").agg(
        F.max_by("name", F.when(F.col("name").isNotNull(), F.struct("at", "event_id"))).alias("validator_name"),
        F.coalesce(first(ONBOARDED, "kind"), F.lit("super_validator")).alias("validator_type"),
        F.count_if(F.col("step") == REQUESTED).alias("n_requests"),
        first(REQUESTED, "at").alias("requested_at"),
        first(REQUESTED, "event_id").alias("request_event_id"),
        first(REQUESTED, "sponsor").alias("request_sponsor"),
        first(ONBOARDED, "at").alias("onboarded_at"),
        first(ONBOARDED, "event_id").alias("onboarding_event_id"),
        first(ONBOARDED, "sponsor").alias("onboarding_sponsor"),
        first(ONBOARDED, "weight").alias("sv_reward_weight"),
        first(EXPIRED, "at").alias("expired_at"),
        first(EXPIRED, "expiration_type").alias("expiration_type"),
        first(OFFBOARDED, "at").alias("offboarded_at"),
        first(OFFBOARDED, "event_id").alias("offboarding_event_id"),
    )
    status = (
        F.when(F.col("offboarded_at").isNotNull(), "offboarded")
        .when(F.col("onboarded_at").isNotNull(), "active")
        .when(F.col("expired_at").isNotNull(), "request_expired")
        .otherwise("request_pending")
    )
    ended = F.coalesce(F.col("offboarded_at"), ts_lit(ctx.as_of))
    return terms.select(
        "*",
        status.alias("validator_status"),
        midnights_between("requested_at", "onboarded_at").alias("days_from_request_to_onboarding"),
        midnights_between(F.col("onboarded_at"), ended).alias("days_active"),
        (F.col("term") == F.max("term").over(Window.partitionBy("validator_party"))).alias("is_current"),
    )
