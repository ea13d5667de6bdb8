"""Typed access to VARIANT payloads.

Payloads are schema-on-read: each table casts the paths it needs. Casts use
``try_variant_get`` so that one malformed value yields NULL instead of
failing a whole refresh; quoted numbers (``"12"``) and ``Z``-suffixed ISO
times convert like bare ones.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEC = "decimal(38,10)"
ARR = "array<string>"

# Key prefix of the ledger's metadata values (``meta.values``).
META_PREFIX = "splice.lfdecentralizedtrust.org/"


def _col(v) -> Column:
    return F.col(v) if isinstance(v, str) else v


def get(v, path: str, type_: str = "string") -> Column:
    """Value at a JSON path, cast to a Spark type; NULL if absent, JSON null or unconvertible."""
    return F.try_variant_get(_col(v), path, type_)


def present(v, path: str) -> Column:
    """True when the path exists, a JSON ``null`` counting as present."""
    return F.try_variant_get(_col(v), path, "variant").isNotNull()


def quoted(key: str) -> str:
    """A path step for a key holding dots or slashes."""
    return '["' + key.replace('"', '\\"') + '"]'


def meta(v, key: str, base: str = "$.exercise_result.meta.values", prefix: str = META_PREFIX) -> Column:
    """Value of a ledger metadata entry, e.g. ``meta(ev, "tx-kind")``."""
    return get(v, base + quoted(prefix + key))


def array_size(v, path: str) -> Column:
    """Length of a JSON array; NULL if absent or not an array."""
    return F.array_size(F.try_variant_get(_col(v), path, "array<variant>"))
