"""Silver layer: de-duplicated updates and their flattened events.

The raw feed repeats updates (redelivery, overlapping pages, migrations). Each
``(update_id, migration_id)`` keeps the copy loaded last; the JSON is parsed
only for that copy, and its ``events_by_id`` map is exploded into one row per
event. De-duplication runs *before* the explode so the shuffle carries one row
per delivered update, not per event.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import VariantType

from ledgerlake.context import DEFAULT_CONTEXT, RunContext
from ledgerlake.functions.timefmt import ts_lit
from ledgerlake.functions.variant import ARR, get

UPDATE_KEY = ["update_id", "migration_id"]


def latest_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """Keep the first row per key under ``order`` (pass descending columns for "newest")."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def _is_variant(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, VariantType)


def update_document(df: DataFrame) -> Column:
    """``update_json`` as a VARIANT, whether it was landed as text or as VARIANT."""
    return F.col("update_json") if _is_variant(df, "update_json") else F.try_parse_json(F.col("update_json"))


def update_text(df: DataFrame) -> Column:
    """``update_json`` as text, the tie-break between copies loaded at the same time."""
    return F.to_json(F.col("update_json")) if _is_variant(df, "update_json") else F.col("update_json")


def can_name(df: DataFrame, name: str) -> Column:
    """False for updates whose payload text shows, unparsed, that no string in it holds ``name`` (ASCII letters).

    JSON writes such a letter either as itself or as an escape like ``\\u0049``,
    so text with neither the name nor such an escape can't hold it.
    """
    if _is_variant(df, "update_json"):
        return F.lit(True)
    return F.col("update_json").contains(name) | F.col("update_json").contains("\\u00")


def dedupe_updates(raw: DataFrame) -> DataFrame:
    """One raw row per ``(update_id, migration_id)``: latest load time, then greatest payload text.

    Adds ``doc``, the parsed payload of the kept copy.
    """
    kept = latest_per_key(raw, UPDATE_KEY, [F.col("inserted_timestamp").desc(), update_text(raw).desc()])
    return kept.withColumn("doc", update_document(kept))


def _event_map(doc: Column) -> Column:
    return F.try_variant_get(doc, "$.events_by_id", "map<string,variant>")


def silver_updates(raw: DataFrame, ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """One row per de-duplicated update: envelope, sorted event ids and event count."""
    return updates_from_deduped(dedupe_updates(raw), ctx)


def updates_from_deduped(d: DataFrame, ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """Silver update rows from already de-duplicated, parsed updates (see :func:`dedupe_updates`)."""
    event_ids = F.coalesce(F.array_sort(F.map_keys(_event_map(F.col("doc")))), F.array().cast(ARR))
    return d.select(
        "update_id",
        "migration_id",
        "record_time",
        get("doc", "$.effective_at", "timestamp_ntz").alias("effective_at"),
        get("doc", "$.synchronizer_id").alias("synchronizer_id"),
        get("doc", "$.workflow_id").alias("workflow_id"),
        get("doc", "$.root_event_ids", ARR).alias("root_event_ids"),
        event_ids.alias("event_ids"),
        F.array_size(event_ids).cast("bigint").alias("event_count"),
        F.col("inserted_timestamp").alias("_inserted_timestamp"),
        ts_lit(ctx.run_ts).alias("inserted_timestamp"),
        ts_lit(ctx.run_ts).alias("modified_timestamp"),
    )


def event_index(event_id: Column, update_id: Column) -> Column:
    """The event key with the update id and every colon removed, as a number (``:10`` after ``:2``)."""
    digits = F.replace(F.replace(event_id, update_id, F.lit("")), F.lit(":"), F.lit(""))
    return digits.try_cast("bigint")


def explode_events(deduped: DataFrame, ctx: RunContext = DEFAULT_CONTEXT, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per entry of each update's ``events_by_id``; none for an empty map.

    Keeps the event payload as ``event_json`` (VARIANT) plus the fields most
    tables filter on, so those filters are pushed into scans of a stored table.
    Columns of the update named in ``keep`` come along.
    """
    base = deduped.select(
        "update_id",
        "migration_id",
        "record_time",
        get("doc", "$.effective_at", "timestamp_ntz").alias("effective_at"),
        get("doc", "$.root_event_ids", ARR).alias("root_event_ids"),
        "inserted_timestamp",
        *keep,
        F.explode(_event_map(F.col("doc"))).alias("event_id", "event_json"),
    )
    ev = F.col("event_json")
    return base.select(
        "update_id",
        "migration_id",
        "record_time",
        "effective_at",
        "root_event_ids",
        F.coalesce(F.array_contains(F.col("root_event_ids"), F.col("event_id")), F.lit(False)).alias("is_root_event"),
        "event_id",
        event_index(F.col("event_id"), F.col("update_id")).alias("event_index"),
        get(ev, "$.event_type").alias("event_type"),
        get(ev, "$.choice").alias("choice"),
        get(ev, "$.template_id").alias("template_id"),
        F.col("inserted_timestamp").alias("_inserted_timestamp"),
        ts_lit(ctx.run_ts).alias("inserted_timestamp"),
        ts_lit(ctx.run_ts).alias("modified_timestamp"),
        F.lit(ctx.run_id).alias("_invocation_id"),
        get(ev, "$.contract_id").alias("contract_id"),
        "event_json",
        *keep,
    )


def silver_events(raw: DataFrame, ctx: RunContext = DEFAULT_CONTEXT, naming: str | None = None) -> DataFrame:
    """De-duplicate the raw feed, then flatten each kept update into its events.

    With ``naming``, updates that can't name that template are left out before
    their payload is parsed; every event of the template is still there.
    """
    kept = dedupe_updates(raw)
    return explode_events(kept if naming is None else kept.filter(can_name(kept, naming)), ctx)


# Columns of the public silver event table, in order (payload columns follow).
SILVER_EVENT_COLUMNS = [
    "update_id", "migration_id", "record_time", "effective_at", "root_event_ids", "is_root_event",
    "event_id", "event_index", "event_type", "choice", "template_id", "_inserted_timestamp",
    "inserted_timestamp", "modified_timestamp", "_invocation_id",
]
