"""The table lineage of one refresh, built lazily from the landed inputs.

``LedgerModel`` wires the operators in lineage order: raw feed -> silver
updates and events -> gold facts -> priced transfers and exchange flows,
with the price and label dimensions alongside. Every attribute is a lazy
DataFrame; nothing runs until an action or a write.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.context import DEFAULT_CONTEXT, RunContext
from ledgerlake.operators import silver
from ledgerlake.plans import dimensions, governance, ledger, locks, onboarding, rewards, rounds, valued
from ledgerlake.sources.status import feed_status
from ledgerlake.sources.tables import LedgerSources


class LedgerModel:
    """All tables of a refresh over the inputs in ``data_dir`` (or over given DataFrames)."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str | None = None,
        ctx: RunContext = DEFAULT_CONTEXT,
        raw: DataFrame | None = None,
        events: DataFrame | None = None,
        loaded_before: dt.datetime | None = None,
    ):
        self.spark = spark
        self.ctx = ctx
        self.sources = LedgerSources(spark, data_dir, loaded_before) if data_dir else None
        self._raw = raw
        self._events = events

    @classmethod
    def from_warehouse(
        cls, spark: SparkSession, warehouse: str, data_dir: str | None = None, ctx: RunContext = DEFAULT_CONTEXT
    ) -> "LedgerModel":
        """A model whose stored tables are read from a refreshed warehouse.

        Every table the refresh wrote is read from its Parquet folder (filters
        and column pruning reach those scans). The statuses in the lifecycles are
        those of the instant that the refresh was given.
        """
        from ledgerlake.operators.incremental import read_if_exists

        model = cls(spark, data_dir, ctx)
        from ledgerlake.plans.refresh import CATALOG, DERIVED

        stored = ["silver_updates", "silver_events", *(spec.name for spec in CATALOG), *DERIVED]
        for name in stored:
            table = read_if_exists(spark, f"{warehouse.rstrip('/')}/{name}")
            if table is None:
                continue
            table = table.drop("effective_date")
            if name == "silver_events":
                model._events = table
            else:
                model.__dict__[name] = table
        return model

    # ------------------------------------------------------------ inputs
    @cached_property
    def raw(self) -> DataFrame:
        return self._raw if self._raw is not None else self.sources.ledger_updates

    @cached_property
    def token_prices(self) -> DataFrame:
        return self.sources.token_prices

    @cached_property
    def native_assets(self) -> DataFrame:
        return self.sources.native_assets

    @cached_property
    def address_labels(self) -> DataFrame:
        return self.sources.address_labels

    # ------------------------------------------------------------ silver
    @cached_property
    def silver_updates(self) -> DataFrame:
        return silver.silver_updates(self.raw, self.ctx)

    @cached_property
    def events(self) -> DataFrame:
        return self._events if self._events is not None else silver.silver_events(self.raw, self.ctx)

    def _events_naming(self, template: str) -> DataFrame:
        """Events to pick one template's from: given or stored ones, else those of the raw updates that can name it."""
        return self._events if self._events is not None else silver.silver_events(self.raw, self.ctx, template)

    # -------------------------------------------------------------- gold
    @cached_property
    def fact_updates(self) -> DataFrame:
        return ledger.fact_updates(self.silver_updates)

    @cached_property
    def fact_events(self) -> DataFrame:
        return ledger.fact_events(self.events, self.ctx)

    @cached_property
    def fact_transfers(self) -> DataFrame:
        return ledger.fact_transfers(self.events, self.ctx)

    @cached_property
    def fact_transfer_summary(self) -> DataFrame:
        return ledger.fact_transfer_summary(self.events, self.ctx)

    @cached_property
    def fact_balance_changes(self) -> DataFrame:
        return ledger.fact_balance_changes(self.events, self.ctx)

    @cached_property
    def fact_amulet_locks(self) -> DataFrame:
        return locks.fact_amulet_locks(self.events, self.ctx)

    @cached_property
    def fact_amulet_unlocks(self) -> DataFrame:
        return locks.fact_amulet_unlocks(self.events, self.ctx)

    @cached_property
    def amulet_lock_lifecycle(self) -> DataFrame:
        return locks.amulet_lock_lifecycle(self.fact_amulet_locks, self.fact_amulet_unlocks, self.ctx)

    @cached_property
    def fact_app_reward_coupons(self) -> DataFrame:
        return rewards.fact_app_reward_coupons(self.events, self.ctx)

    @cached_property
    def fact_app_rewards(self) -> DataFrame:
        return rewards.fact_app_rewards(self.events, self.ctx)

    @cached_property
    def fact_validator_rewards(self) -> DataFrame:
        return rewards.fact_validator_rewards(self.events, self.ctx)

    @cached_property
    def fact_round_opens(self) -> DataFrame:
        return rounds.fact_round_opens(self._events_naming(rounds.OPENED), self.ctx)

    @cached_property
    def fact_round_closes(self) -> DataFrame:
        return rounds.fact_round_closes(self._events_naming(rounds.CLOSED), self.ctx)

    @cached_property
    def validator_onboarding_requests(self) -> DataFrame:
        return governance.validator_onboarding_requests(self.events, self.ctx)

    @cached_property
    def validator_onboarding_events(self) -> DataFrame:
        return governance.validator_onboarding_events(self.events, self.ctx)

    @cached_property
    def onboarding_request_expirations(self) -> DataFrame:
        return governance.onboarding_request_expirations(self.events, self.ctx)

    @cached_property
    def validator_offboarding_events(self) -> DataFrame:
        return governance.validator_offboarding_events(self.events, self.ctx)

    @cached_property
    def validator_activity(self) -> DataFrame:
        return governance.validator_activity(self.events, self.ctx)

    @cached_property
    def vote_requests(self) -> DataFrame:
        return governance.vote_requests(self.events, self.ctx)

    @cached_property
    def votes_cast(self) -> DataFrame:
        return governance.votes_cast(self.events, self.ctx)

    @cached_property
    def vote_results(self) -> DataFrame:
        return governance.vote_results(self.events, self.ctx)

    @cached_property
    def validator_onboarding_lifecycle(self) -> DataFrame:
        return onboarding.validator_onboarding_lifecycle(
            self.validator_onboarding_requests,
            self.validator_onboarding_events,
            self.onboarding_request_expirations,
            self.validator_offboarding_events,
            self.ctx,
        )

    # -------------------------------------------------------- dimensions
    @cached_property
    def prices_hourly(self) -> DataFrame:
        return dimensions.prices_hourly(self.token_prices, self.ctx)

    @cached_property
    def asset_metadata(self) -> DataFrame:
        return dimensions.asset_metadata(self.native_assets, self.ctx)

    @cached_property
    def dim_labels(self) -> DataFrame:
        return dimensions.dim_labels(self.address_labels, self.ctx)

    # ------------------------------------------------------------ valued
    @cached_property
    def token_transfers_usd(self) -> DataFrame:
        return valued.token_transfers_usd(self.fact_transfers, self.prices_hourly, self.ctx)

    @cached_property
    def cex_flows(self) -> DataFrame:
        return valued.cex_flows(self.token_transfers_usd, self.dim_labels)

    @cached_property
    def feed_status(self) -> DataFrame:
        return feed_status(self.sources.status_polls)
