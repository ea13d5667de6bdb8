"""Ledger analytics on Spark.

Turns the raw JSON update feed of a token ledger into analytics tables:
de-duplicated updates, flattened event trees, transfers valued in USD,
exchange flows, balance changes, lock lifecycles, rewards, mining rounds,
validator lifecycles and governance votes, plus incremental upserts, a
Structured Streaming refresh and data-quality checks.

Every table is a function from DataFrames to a DataFrame; the clock is an
explicit parameter (:class:`ledgerlake.context.RunContext`).
"""

from ledgerlake.context import RunContext

__all__ = ["RunContext"]
