"""Inventory of the fields in event payloads, to notice changes of the feed before tables go wrong."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAYLOADS = ("choice_argument", "exercise_result", "create_arguments")
ELEMENT = "[]"
_FIELDS = "event_name string, payload string, path array<string>, json_type string, n_events bigint, first_seen timestamp_ntz, last_seen timestamp_ntz"
_ARROW = pa.schema([
    ("event_name", pa.string()), ("payload", pa.string()), ("path", pa.list_(pa.string())), ("json_type", pa.string()),
    ("n_events", pa.int64()), ("first_seen", pa.timestamp("us")), ("last_seen", pa.timestamp("us")),
])
_TYPES = {dict: "object", list: "array", str: "string", float: "number", bool: "boolean", type(None): "null"}


def fields(text: str) -> set[tuple[tuple[str, ...], str]]:
    """The distinct (path, type) pairs of all values in a JSON text."""
    found, level = set(), [((), json.loads(text, parse_int=float))]
    while level:
        path, value = level.pop()
        found.add((path, _TYPES[type(value)]))
        if isinstance(value, dict):
            level += [((*path, key), v) for key, v in value.items()]
        elif isinstance(value, list):
            inner = (*path, ELEMENT)
            level += [(inner, v) for v in value]
    return found


def _count_fields(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fields of each batch of payloads, counted; Spark adds the counts of all batches."""
    for batch in batches:
        counts: dict[tuple, list] = {}
        names, payloads, texts, times = (batch.column(c) for c in ("event_name", "payload", "text", "at"))
        for name, payload, text, at in zip(names.to_pylist(), payloads.to_pylist(), texts, times.cast(pa.int64()).to_pylist(), strict=True):
            for field in fields(text.as_py()):
                seen = counts.setdefault((name, payload, *field), [0, at, at])
                seen[0] += 1
                if at is not None:
                    seen[1] = at if seen[1] is None else min(seen[1], at)
                    seen[2] = at if seen[2] is None else max(seen[2], at)
        rows = [(*key[:2], list(key[2]), key[3], *seen) for key, seen in counts.items()]
        columns = zip(*rows, strict=True) if rows else [()] * len(_ARROW)
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _ARROW, strict=True)], schema=_ARROW)


def payload_fields(events: DataFrame) -> DataFrame:
    """Every field of event payloads per choice or template, with its type, its events and when it was first and last seen.

    A path lists the object keys that lead to a value, with ``[]`` for an element of an
    array. A payload of any depth is walked in one pass over the events; only counts
    are shuffled.
    """
    payload = [
        F.struct(F.lit(p).alias("payload"), F.to_json(F.try_variant_get("event_json", f"$.{p}", "variant")).alias("text")) for p in PAYLOADS
    ]
    name = F.coalesce("choice", F.substring_index("template_id", ":", -1))
    texts = events.select(name.alias("event_name"), F.col("effective_at").alias("at"), F.explode(F.array(*payload)).alias("p"))
    texts = texts.select("event_name", "p.payload", "p.text", "at").where("text is not null")
    return (
        texts.mapInArrow(_count_fields, _FIELDS)
        .groupBy("event_name", "payload", "path", "json_type")
        .agg(F.sum("n_events").alias("n_events"), F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"))
    )
