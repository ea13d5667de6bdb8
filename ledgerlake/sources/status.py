"""Polled status responses of the feed service."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROUND_ENDPOINT = "round-of-latest-data"
DSO_ENDPOINT = "dso"


def _latest(polls: DataFrame, endpoint: str, path: str, name: str, time_name: str) -> DataFrame:
    value = F.try_variant_get(F.try_parse_json(F.col("response")), path, "bigint")
    ok = polls.filter(
        (F.col("endpoint") == endpoint) & (F.coalesce(F.col("http_status"), F.lit(200)) < 400)
    ).select("fetched_at", value.alias("v")).filter(F.col("v").isNotNull())
    best = F.max(F.struct(F.col("fetched_at"), F.col("v")))
    return ok.agg(best.alias("b")).select(F.col("b.v").alias(name), F.col("b.fetched_at").alias(time_name))


def feed_status(polls: DataFrame) -> DataFrame:
    """One row: the latest reported mining round and current migration, with their poll times.

    Failed polls and responses without the field are ignored; among polls tied
    on time the greater value wins. Two global aggregates combined without a join.
    """
    rounds = _latest(polls, ROUND_ENDPOINT, "$.data.round", "latest_round", "latest_round_fetched_at")
    migr = _latest(polls, DSO_ENDPOINT, "$.data.sv.migration_id", "current_migration_id", "migration_fetched_at")
    both = rounds.unionByName(migr, allowMissingColumns=True)
    return both.agg(
        F.max("latest_round").alias("latest_round"),
        F.max("latest_round_fetched_at").alias("latest_round_fetched_at"),
        F.max("current_migration_id").alias("current_migration_id"),
        F.max("migration_fetched_at").alias("migration_fetched_at"),
    )
