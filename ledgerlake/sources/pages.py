"""Landed API pages: flattening responses into raw update rows.

A page is one response of the update API, ``{"transactions": [update, ...]}``.
Pages are read in parallel; each response is parsed once into a VARIANT and
its array exploded, so there is no shuffle between the landed files and the
raw table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.context import DEFAULT_CONTEXT, RunContext
from ledgerlake.functions.timefmt import ts_lit
from ledgerlake.functions.variant import get

# Responses this short or shorter carry no updates (``{}``, ``[]``, errors).
MIN_RESPONSE_LENGTH = 10


def page_transactions(response: Column, min_length: int = MIN_RESPONSE_LENGTH) -> Column:
    """The ``transactions`` array of a response as ``array<variant>``; NULL when there is none."""
    parsed = F.try_parse_json(response)
    return F.when(
        F.length(response) > min_length,
        F.try_variant_get(parsed, "$.transactions", "array<variant>"),
    )


def flatten_pages(pages: DataFrame, min_length: int = MIN_RESPONSE_LENGTH) -> DataFrame:
    """One row per element of each page's ``transactions``: page columns plus ``update`` (VARIANT).

    ``page_position`` is the element's index in its page. Repeated updates
    across overlapping pages are all kept.
    """
    keep = [c for c in ("page_id", "fetched_at", "file_name") if c in pages.columns]
    return pages.select(
        *keep, F.posexplode(page_transactions(F.col("response"), min_length)).alias("page_position", "update")
    )


def update_envelope(update: Column) -> list[Column]:
    """Feed-position columns lifted from an update document."""
    return [
        get(update, "$.update_id").alias("update_id"),
        get(update, "$.migration_id", "bigint").alias("migration_id"),
        get(update, "$.record_time", "timestamp_ntz").alias("record_time"),
    ]


def raw_updates(flat: DataFrame, ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """Raw update rows from flattened pages, stamped with load time and run id; duplicates kept."""
    keep = [c for c in ("page_id",) if c in flat.columns]
    return flat.select(
        *keep,
        *update_envelope(F.col("update")),
        F.col("update").alias("update_json"),
        ts_lit(ctx.run_ts).alias("inserted_timestamp"),
        F.lit(ctx.run_id).alias("_invocation_id"),
    )


def page_cursors(pages: DataFrame, min_length: int = MIN_RESPONSE_LENGTH) -> DataFrame:
    """Per page, the newest record time and (independently) the newest migration among its updates.

    Computed with array functions on each page row: no explode, no shuffle.
    NULL for pages without updates.
    """
    txs = page_transactions(F.col("response"), min_length)
    return pages.select(
        "page_id",
        F.array_max(F.transform(txs, lambda u: get(u, "$.record_time", "timestamp_ntz"))).alias("max_record_time"),
        F.array_max(F.transform(txs, lambda u: get(u, "$.migration_id", "bigint"))).alias("max_migration_id"),
    )


def update_archive(pages: DataFrame) -> DataFrame:
    """Distinct ``(update_id, migration_id)`` found in any page, with its record time."""
    flat = flatten_pages(pages).select(*update_envelope(F.col("update")))
    return flat.groupBy("update_id", "migration_id").agg(F.max("record_time").alias("record_time"))
