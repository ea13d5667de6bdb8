"""Shared projection helpers for tables built from silver events.

Most gold tables are a filter on the event stream plus a list of typed paths
into the event payload; these helpers keep those lists short and uniform.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import VariantType

from ledgerlake.context import RunContext
from ledgerlake.functions.keys import surrogate_key
from ledgerlake.functions.timefmt import ts_lit
from ledgerlake.functions.variant import ARR, DEC, get, meta

EV = "event_json"

# Envelope columns every event table starts with.
ENV = ["update_id", "migration_id", "record_time", "effective_at", "event_id", "event_index"]

CREATED = "created_event"
EXERCISED = "exercised_event"


def ev(path: str, type_: str = "string") -> Column:
    """A typed field of the event payload; ``path`` is relative to the event."""
    return get(EV, "$." + path, type_)


def ca(path: str, type_: str = "string") -> Column:
    return ev("choice_argument." + path, type_)


def er(path: str, type_: str = "string") -> Column:
    return ev("exercise_result." + path, type_)


def cr(path: str, type_: str = "string") -> Column:
    return ev("create_arguments." + path, type_)


def raw(path: str) -> Column:
    """A sub-document of the event, kept as VARIANT."""
    return F.try_variant_get(EV, "$." + path, "variant")


def tx_meta(key: str) -> Column:
    return meta(EV, key)


def audit(ctx: RunContext) -> list[Column]:
    return [ts_lit(ctx.run_ts).alias("inserted_timestamp"), ts_lit(ctx.run_ts).alias("modified_timestamp")]


def key_of(name: str, *cols) -> Column:
    return surrogate_key(*cols).alias(name)


def created(events: DataFrame, template_suffix: str) -> DataFrame:
    """Created events whose template id ends with the suffix (case matters)."""
    return events.filter((F.col("event_type") == CREATED) & F.col("template_id").endswith(template_suffix))


def exercised(events: DataFrame, *choices: str) -> DataFrame:
    """Events exercising one of the choices."""
    return events.filter(F.col("choice").isin(list(choices)))


def contract_fields() -> list[Column]:
    return [
        F.col("event_type"),
        ev("contract_id").alias("contract_id"),
        ev("package_name").alias("package_name"),
        F.col("template_id"),
    ]


def exercise_fields() -> list[Column]:
    return [
        ev("acting_parties", ARR).alias("acting_parties"),
        ev("child_event_ids", ARR).alias("child_event_ids"),
        ev("consuming", "boolean").alias("consuming"),
    ]


def created_fields() -> list[Column]:
    return [
        ev("created_at", "timestamp_ntz").alias("created_at"),
        ev("signatories", ARR).alias("signatories"),
        ev("observers", ARR).alias("observers"),
    ]


def public(df: DataFrame, keep_variant: tuple[str, ...] = ()) -> DataFrame:
    """The table without its VARIANT pass-through columns (for exports and comparisons)."""
    cols = [f.name for f in df.schema.fields if not isinstance(f.dataType, VariantType) or f.name in keep_variant]
    return df.select(*cols)


__all__ = [
    "ARR", "DEC", "ENV", "EV", "CREATED", "EXERCISED", "ev", "ca", "er", "cr", "raw", "tx_meta", "audit",
    "key_of", "created", "exercised", "contract_fields", "exercise_fields", "created_fields", "public",
]
