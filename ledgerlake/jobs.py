"""Runnable jobs: one function per published table or report, taking ``(spark, data_dir)``.

``data_dir`` holds the landed inputs as ``<name>.parquet`` datasets. Each job
uses the snapshot clock of :data:`ledgerlake.context.DEFAULT_CONTEXT` unless a
``ctx`` is passed. Table and report jobs read a refreshed warehouse instead of the
raw feed if given its folder as ``warehouse``. Jobs that maintain stored tables or streams write under the
session's shared work folder (``spark.checkpoint.dir``) and return what they
wrote, read back as a DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.context import DEFAULT_CONTEXT, RunContext, fresh_path
from ledgerlake.functions.timefmt import ts_lit
from ledgerlake.model import LedgerModel
from ledgerlake.operators import incremental as inc
from ledgerlake.operators import quality as q
from ledgerlake.operators.silver import SILVER_EVENT_COLUMNS, dedupe_updates, explode_events, silver_updates as build_silver_updates
from ledgerlake.plans import accounts, holdings, reports
from ledgerlake.plans.ancestry import event_ancestry as solve_ancestry
from ledgerlake.plans.common import public
from ledgerlake.plans.payloads import payload_fields as count_payload_fields
from ledgerlake.plans.refresh import UNPUBLISHED, refresh
from ledgerlake.plans.restatements import cex_flow_restatements as restate_cex_flows
from ledgerlake.plans.valued import DIRECTIONS
from ledgerlake.sources import catch_up, cursors, pages, registry
from ledgerlake.sources.tables import LedgerSources
from ledgerlake.streaming import feed as stream_feed


def _model(
    spark: SparkSession, data_dir: str, ctx: RunContext = DEFAULT_CONTEXT, warehouse: str | None = None
) -> LedgerModel:
    """The tables over the landed feed, or those that a refresh stored under ``warehouse``."""
    return LedgerModel.from_warehouse(spark, warehouse, data_dir, ctx) if warehouse else LedgerModel(spark, data_dir, ctx)


# ------------------------------------------------------------- silver

def silver_updates(spark: SparkSession, data_dir: str, ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """De-duplicated updates with envelope, sorted event ids and event count."""
    return _model(spark, data_dir, ctx).silver_updates


def silver_events(spark: SparkSession, data_dir: str, ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """One row per event of each de-duplicated update, with root flag, index and choice."""
    return _model(spark, data_dir, ctx).events.select(*SILVER_EVENT_COLUMNS)


# --------------------------------------------------------------- gold

def _gold(name: str):
    def job(spark: SparkSession, data_dir: str, ctx: RunContext = DEFAULT_CONTEXT, warehouse: str | None = None) -> DataFrame:
        return public(getattr(_model(spark, data_dir, ctx, warehouse), name)).drop(*UNPUBLISHED.get(name, ()))

    job.__name__ = name
    job.__doc__ = (_table_doc(name) or f"The {name} table") + " Over the whole feed; payload columns left out."
    return job


def _table_doc(name: str) -> str | None:
    """First docstring line of the function that builds a table, for the job that publishes it."""
    from ledgerlake.plans import dimensions, governance, ledger, locks, rewards, rounds, valued
    from ledgerlake.sources import status

    for module in (ledger, locks, rewards, rounds, governance, dimensions, valued, status):
        fn = getattr(module, name, None)
        if callable(fn) and fn.__doc__:
            return fn.__doc__.strip().split("\n")[0]
    return None


fact_updates = _gold("fact_updates")
fact_events = _gold("fact_events")
fact_transfers = _gold("fact_transfers")
fact_transfer_summary = _gold("fact_transfer_summary")
fact_balance_changes = _gold("fact_balance_changes")
fact_amulet_locks = _gold("fact_amulet_locks")
fact_amulet_unlocks = _gold("fact_amulet_unlocks")
fact_app_reward_coupons = _gold("fact_app_reward_coupons")
fact_app_rewards = _gold("fact_app_rewards")
fact_round_opens = _gold("fact_round_opens")
fact_round_closes = _gold("fact_round_closes")
amulet_lock_lifecycle = _gold("amulet_lock_lifecycle")
token_transfers_usd = _gold("token_transfers_usd")
cex_flows = _gold("cex_flows")
prices_hourly = _gold("prices_hourly")
asset_metadata = _gold("asset_metadata")
dim_labels = _gold("dim_labels")
validator_onboarding_requests = _gold("validator_onboarding_requests")
validator_onboarding_events = _gold("validator_onboarding_events")
onboarding_request_expirations = _gold("onboarding_request_expirations")
validator_offboarding_events = _gold("validator_offboarding_events")
validator_activity = _gold("validator_activity")
validator_rewards = _gold("fact_validator_rewards")
vote_requests = _gold("vote_requests")
votes_cast = _gold("votes_cast")
vote_results = _gold("vote_results")
validator_onboarding_lifecycle = _gold("validator_onboarding_lifecycle")
feed_status = _gold("feed_status")


# ------------------------------------------------------------ reports

def _report(fn, *tables: str):
    def job(spark: SparkSession, data_dir: str, ctx: RunContext = DEFAULT_CONTEXT, warehouse: str | None = None) -> DataFrame:
        m = _model(spark, data_dir, ctx, warehouse)
        return fn(*[getattr(m, t) for t in tables])

    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


contract_lifecycle = _report(reports.contract_lifecycle, "fact_events")
party_activity_summary = _report(reports.party_activity_summary, "fact_events")
update_throughput_hourly = _report(reports.update_throughput_hourly, "fact_updates")
choice_mix_daily = _report(reports.choice_mix_daily, "fact_events")
approx_active_parties_daily = _report(reports.approx_active_parties_daily, "fact_events")
daily_transfer_volume = _report(reports.daily_transfer_volume, "token_transfers_usd")
daily_fees = _report(reports.daily_fees, "fact_transfer_summary")
cex_daily_flows = _report(reports.cex_daily_flows, "cex_flows")
missing_price_hours = _report(reports.missing_price_hours, "token_transfers_usd")
top_receivers_usd = _report(reports.top_receivers_usd, "token_transfers_usd")
volume_by_label_type = _report(reports.volume_by_label_type, "token_transfers_usd", "dim_labels")
party_net_balance_change = _report(reports.party_net_balance_change, "fact_balance_changes")
daily_price_ohlc = _report(reports.daily_price_ohlc, "prices_hourly")
round_issuance_timeline = _report(reports.round_issuance_timeline, "fact_round_opens", "fact_round_closes")
validator_rewards_by_round = _report(reports.validator_rewards_by_round, "fact_validator_rewards")
app_rewards_by_provider_round = _report(reports.app_rewards_by_provider_round, "fact_app_reward_coupons")
expired_app_rewards_daily = _report(reports.expired_app_rewards_daily, "fact_app_rewards")
lock_expiry_schedule = _report(reports.lock_expiry_schedule, "amulet_lock_lifecycle")
lock_status_summary = _report(reports.lock_status_summary, "amulet_lock_lifecycle")
unlocks_daily = _report(reports.unlocks_daily, "fact_amulet_unlocks")
locked_amount_by_holder = _report(reports.locked_amount_by_holder, "amulet_lock_lifecycle")
validator_liveness_daily = _report(reports.validator_liveness_daily, "validator_activity")
onboarding_funnel_monthly = _report(
    reports.onboarding_funnel_monthly,
    "validator_onboarding_requests", "validator_onboarding_events", "onboarding_request_expirations",
    "validator_offboarding_events",
)
vote_participation_by_sv = _report(reports.vote_participation_by_sv, "votes_cast")
governance_outcomes_by_action = _report(reports.governance_outcomes_by_action, "vote_results")
ingest_lag = _report(reports.ingest_lag, "feed_status", "fact_round_opens")
validator_uptime = _report(reports.validator_uptime, "validator_activity")
proposal_lifecycle = _report(reports.proposal_lifecycle, "vote_requests", "votes_cast", "vote_results")
app_earnings_monthly = _report(accounts.app_earnings_monthly, "fact_app_reward_coupons", "fact_round_opens", "fact_app_rewards")
exchange_fund_trace = _report(accounts.exchange_fund_trace, "fact_transfers", "dim_labels")
exchange_deposit_wallets = _report(accounts.exchange_deposit_wallets, "fact_transfers", "dim_labels")
event_ancestry = _report(solve_ancestry, "fact_events")
payload_fields = _report(count_payload_fields, "events")
cex_flow_restatements = _report(restate_cex_flows, "raw", "token_prices", "address_labels")
late_arrival_report = _report(reports.late_arrival_report, "raw")
duplicate_deliveries = _report(reports.duplicate_deliveries, "raw")


def party_statements(
    spark: SparkSession, data_dir: str, ctx: RunContext = DEFAULT_CONTEXT, warehouse: str | None = None, path: str | None = None
) -> DataFrame:
    """Account statements of all parties, stored (at ``path``) so that one party's lines are found without reading the rest."""
    statements = accounts.party_statements(_model(spark, data_dir, ctx, warehouse).fact_transfers)
    return accounts.write_statements(spark, statements, path or fresh_path(spark, "party_statements"))


def holdings_daily(
    spark: SparkSession, data_dir: str, ctx: RunContext = DEFAULT_CONTEXT, warehouse: str | None = None, path: str | None = None
) -> DataFrame:
    """Holders, total and concentration of holdings per day; every party's daily balance is stored (at ``path``)."""
    balances = holdings.daily_balances(_model(spark, data_dir, ctx, warehouse).fact_balance_changes)
    return holdings.holdings_daily(holdings.write_balances(spark, balances, path or fresh_path(spark, "daily_balances")))


# ------------------------------------------------------------- ingest

def ingest_feed_pages(spark: SparkSession, data_dir: str, ctx: RunContext = DEFAULT_CONTEXT, raw_table: str | None = None) -> DataFrame:
    """Flatten landed pages into raw update rows and append them to the raw table (laid out by record date)."""
    src = LedgerSources(spark, data_dir)
    rows = pages.raw_updates(pages.flatten_pages(src.feed_pages), ctx)
    path = raw_table or fresh_path(spark, "ledger_updates")
    laid_out = rows.withColumn("record_date", F.to_date("record_time"))
    laid_out.write.mode("append").partitionBy("record_date").parquet(path)
    stored = spark.read.schema(laid_out.schema).parquet(path).filter(F.col("_invocation_id") == ctx.run_id)
    return stored.select("page_id", "update_id", "migration_id", "record_time", "update_json", "inserted_timestamp", "_invocation_id")


def resume_cursor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the next ingest run resumes: newest record time less one minute, newest migration."""
    return cursors.resume_cursor(LedgerSources(spark, data_dir).ledger_updates)


def page_cursors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest record time and migration per landed page."""
    return pages.page_cursors(LedgerSources(spark, data_dir).feed_pages)


# Cursor of the documented example run: migration 4 from 2025-11-25.
EXAMPLE_CURSOR = (4, dt.datetime(2025, 11, 25))


def updates_after(spark: SparkSession, data_dir: str, cursor: tuple[int, dt.datetime] = EXAMPLE_CURSOR) -> DataFrame:
    """The next run's updates after a cursor, taken from the archive of landed pages."""
    archive = pages.update_archive(LedgerSources(spark, data_dir).feed_pages)
    return cursors.updates_after(archive, cursor[0], cursor[1])


def catch_up_ingest(spark: SparkSession, data_dir: str, raw_table: str | None = None) -> DataFrame:
    """Ingest from the archive, each run from the raw table's own cursor, until a run brings nothing new."""
    path = raw_table or fresh_path(spark, "caught_up_updates")
    archive = pages.update_archive(LedgerSources(spark, data_dir).feed_pages)
    return catch_up.catch_up(spark, archive, path)


# Day of the documented example backfill.
EXAMPLE_BACKFILL_DAY = dt.date(2025, 11, 5)


def backfill_cursor(spark: SparkSession, data_dir: str, day: dt.date = EXAMPLE_BACKFILL_DAY) -> DataFrame:
    """Cursor for backfilling one day: its newest record time, floored at midnight."""
    return cursors.backfill_cursor(LedgerSources(spark, data_dir).ledger_updates, day)


def files_with_load_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed pages with their file registration time (full form, no lookback)."""
    src = LedgerSources(spark, data_dir)
    return registry.files_with_load_time(src.feed_pages, src.landed_files)


# -------------------------------------------------------- incremental

# Two example load times: a first build, then an incremental run.
FIRST_RUN = dt.datetime(2025, 11, 1)
SECOND_RUN = dt.datetime(2025, 12, 2)


def _split_runs(spark: SparkSession, data_dir: str):
    raw = LedgerSources(spark, data_dir).ledger_updates
    before = raw.filter(F.col("inserted_timestamp") < ts_lit(FIRST_RUN))
    since = raw.filter(F.col("inserted_timestamp") >= ts_lit(FIRST_RUN))
    return raw, before, since


_MERGE_COLUMNS = ["migration_id", "event_id", "update_id", "effective_at", "event_type", "choice",
                  "_inserted_timestamp", "inserted_timestamp", "modified_timestamp"]


def changed_since_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows a silver refresh must reprocess: loaded at or after the target's watermark less five minutes."""
    raw, before, _ = _split_runs(spark, data_dir)
    path = fresh_path(spark, "silver_updates")
    inc.write_table(build_silver_updates(before, DEFAULT_CONTEXT.at(FIRST_RUN)), path)
    mark = inc.watermark(spark.read.parquet(path))
    return inc.changed_since(raw, mark, "inserted_timestamp", dt.timedelta(minutes=5))


def incremental_event_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver events refreshed in two runs: a first build, then a merge of rows loaded since (5-minute lookback)."""
    raw, before, _ = _split_runs(spark, data_dir)
    path = fresh_path(spark, "silver_events")
    keys = ["effective_at", "migration_id", "event_id"]
    first = explode_events(dedupe_updates(before), DEFAULT_CONTEXT.at(FIRST_RUN)).withColumn(
        "effective_date", F.to_date("effective_at")
    )
    inc.write_table(first, path, "effective_date")
    mark = inc.watermark(spark.read.schema(first.schema).parquet(path))
    changed = inc.changed_since(raw, mark, "inserted_timestamp", dt.timedelta(minutes=5))
    batch = explode_events(dedupe_updates(changed), DEFAULT_CONTEXT.at(SECOND_RUN))
    inc.merge_into_range(spark, path, batch.withColumn("effective_date", F.to_date("effective_at")), keys, "effective_date")
    return spark.read.schema(first.schema).parquet(path).select(
        "migration_id", "event_id", "effective_at", "update_id", "event_type", "choice",
        "_inserted_timestamp", "inserted_timestamp", "modified_timestamp",
    )


def _event_runs(spark: SparkSession, data_dir: str):
    _, before, since = _split_runs(spark, data_dir)
    target = explode_events(dedupe_updates(before), DEFAULT_CONTEXT.at(FIRST_RUN))
    batch = explode_events(dedupe_updates(since), DEFAULT_CONTEXT.at(SECOND_RUN))
    return target, batch


def upsert_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a later batch of silver events into an earlier table by (migration_id, event_id), in place."""
    target, batch = _event_runs(spark, data_dir)
    path = fresh_path(spark, "events_by_key")
    inc.write_table(target.select(*_MERGE_COLUMNS), path)
    return inc.merge_into(spark, path, batch.select(*_MERGE_COLUMNS), ["migration_id", "event_id"])


def upsert_in_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a later batch into an earlier table, matching only rows in the batch's effective-date range."""
    target, batch = _event_runs(spark, data_dir)
    path = fresh_path(spark, "events_by_date")
    def dated(df: DataFrame) -> DataFrame:
        return df.select(*_MERGE_COLUMNS).withColumn("effective_date", F.to_date("effective_at"))

    inc.write_table(dated(target), path, "effective_date")
    inc.merge_into_range(spark, path, dated(batch), ["migration_id", "event_id"], "effective_date")
    return spark.read.schema(dated(target).schema).parquet(path).select(*_MERGE_COLUMNS)


def delete_insert_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the rows of the batch's keys: delete every target row with a batch key, insert the batch."""
    _, before, since = _split_runs(spark, data_dir)
    cols = ["update_id", "migration_id", "record_time", "effective_at", "event_count",
            "_inserted_timestamp", "inserted_timestamp", "modified_timestamp"]
    target = build_silver_updates(before, DEFAULT_CONTEXT.at(FIRST_RUN)).select(*cols)
    batch = build_silver_updates(since, DEFAULT_CONTEXT.at(SECOND_RUN)).select(*cols)
    path = fresh_path(spark, "updates_delete_insert")
    inc.write_table(target, path)
    return inc.replace_table(spark, inc.delete_insert(spark.read.parquet(path), batch, ["update_id", "migration_id"]), path)


def append_new_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a batch that carries columns the table lacks: they are added, NULL in old rows."""
    target, batch = _event_runs(spark, data_dir)
    path = fresh_path(spark, "events_new_columns")
    inc.write_table(target.select(*[c for c in _MERGE_COLUMNS if c != "event_type"]), path)
    merged = inc.append_new_columns(spark.read.parquet(path), batch.select(*_MERGE_COLUMNS, "template_id"), ["migration_id", "event_id"])
    return inc.replace_table(spark, merged, path)


def full_refresh(spark: SparkSession, data_dir: str, ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """Build every silver and gold table into a new warehouse folder; one row per table written."""
    return refresh(spark, data_dir, fresh_path(spark, "warehouse"), ctx).drop("new_rows")


# Load times up to which the runs of the documented schedule see the sources.
SCHEDULE = (dt.datetime(2025, 10, 1), FIRST_RUN, SECOND_RUN)


def scheduled_refresh(spark: SparkSession, data_dir: str, schedule: tuple[dt.datetime, ...] = SCHEDULE) -> DataFrame:
    """Keep one warehouse current over successive runs; rows and new rows of every table after each run."""
    warehouse = fresh_path(spark, "warehouse")
    runs = []
    for number, at in enumerate(schedule, 1):
        tables = refresh(spark, data_dir, warehouse, DEFAULT_CONTEXT.at(at), loaded_before=at).collect()
        runs += [(number, t.table, t.rows, t.new_rows) for t in tables]
    return spark.createDataFrame(runs, "run int, table string, rows bigint, new_rows bigint")


# ------------------------------------------------------------ streams

def stream_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh silver events from landed pages as a restartable stream; returns the table."""
    return stream_feed.stream_refresh_dir(spark, data_dir)


def stream_cex_netflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net exchange flows maintained from the landed page stream; returns the totals table."""
    return stream_feed.stream_cex_netflow_dir(spark, data_dir)


# ------------------------------------------------------------- checks

def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transfers without outputs: ``num_outputs`` NULL in the transfer summary."""
    return q.check_not_null(_model(spark, data_dir).fact_transfer_summary, "num_outputs", ["migration_id", "event_id"])


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round numbers held by more than one issuing-round row."""
    return q.check_unique(_model(spark, data_dir).fact_round_opens, "round_number")


def check_unique_combination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transfer outputs whose (event_id, output_index) grain repeats."""
    return q.check_unique_combination(_model(spark, data_dir).fact_transfers, ["event_id", "output_index"])


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exchange-flow directions outside the four known ones."""
    return q.check_accepted_values(_model(spark, data_dir).cex_flows, "direction", list(DIRECTIONS))


def check_accepted_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Priced transfer outputs with a negative amount."""
    return q.check_accepted_range(
        _model(spark, data_dir).token_transfers_usd, "amount", lo=0,
        report=["migration_id", "event_id", "output_index", "amount"],
    )


def check_recency(spark: SparkSession, data_dir: str, ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """Fails when the newest transfer is over 24 hours older than ``as_of``."""
    return q.check_recency(_model(spark, data_dir, ctx).fact_transfers, "effective_at", 24, ctx.as_of)


def check_sequential_rounds(spark: SparkSession, data_dir: str, ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """Issuing rounds that do not follow the previous one by one, ignoring the last four hours."""
    opens = _model(spark, data_dir, ctx).fact_round_opens
    recent = F.col("effective_at") < ts_lit(ctx.as_of - dt.timedelta(hours=4))
    return q.check_sequential(opens, "round_number", 1, where=recent)


def sequence_gaps(spark: SparkSession, data_dir: str, ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """Gaps in issuing round numbers up to the day before ``as_of``, largest first."""
    opens = _model(spark, data_dir, ctx).fact_round_opens
    return q.sequence_gaps(opens, "round_number", time_col="effective_at", as_of=ctx.as_of)


def compare_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transfer summaries whose output count disagrees with the transfer outputs, both ways."""
    m = _model(spark, data_dir)
    actual = m.fact_transfer_summary.select("migration_id", "event_id", "num_outputs")
    expected = m.fact_transfers.groupBy("migration_id", "event_id").agg(F.count(F.lit(1)).alias("num_outputs"))
    return q.compare_subset(actual, expected, ["migration_id", "event_id", "num_outputs"])


def quality_report(
    spark: SparkSession, data_dir: str, ctx: RunContext = DEFAULT_CONTEXT, warehouse: str | None = None
) -> DataFrame:
    """Every declared check on every table's recent rows; one row per check with its failures.

    With ``warehouse`` the checks read the refreshed tables stored there.
    """
    from ledgerlake.context import work_dir
    from ledgerlake.plans.checks import declared_checks

    if warehouse is not None:
        return q.quality_report(declared_checks(LedgerModel.from_warehouse(spark, warehouse, data_dir, ctx)), ctx.as_of)

    # Every checked table derives from the events: parse the feed once and cut
    # the lineage with a reliable checkpoint in the shared work folder.
    work_dir(spark)
    base = _model(spark, data_dir, ctx)
    m = LedgerModel(spark, data_dir, ctx, raw=base.raw, events=base.events.checkpoint())
    return q.quality_report(declared_checks(m), ctx.as_of)
