"""Refreshing the stored tables: full build and incremental runs.

A refresh walks the lineage in order. Silver updates and events are written
first; every gold table is built from them, so the raw JSON is parsed once.
Tables are laid out by effective date and maintained by whole updates: an
incremental run finds the updates with newly loaded rows, builds their rows anew
under every migration, and puts them in place of the old ones. The silver step
knows on which dates these updates were and are, and no later merge looks at
other dates. Corrected prices re-value the transfers of their hours, and changed
labels the flows of their addresses, however old these are.

So a table always holds the rows that one full build would give, whatever order
rows are loaded in, and dates without changes keep their files.

Every run needs its own, later ``run_ts``, and sees the rows loaded before it. A run
that ended is noted in the warehouse; the next one starts from there, so what a
broken run left undone is made up for.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.context import DEFAULT_CONTEXT, RunContext, scratch_path, work_dir
from ledgerlake.model import LedgerModel
from ledgerlake.functions.timefmt import hour_floor, ts_lit
from ledgerlake.operators import incremental as inc
from ledgerlake.operators.silver import UPDATE_KEY, dedupe_updates, explode_events, updates_from_deduped
from ledgerlake.plans.common import public
from ledgerlake.plans.dimensions import asset_metadata, dim_labels, prices_hourly
from ledgerlake.plans.valued import cex_flows, token_transfers_usd
from ledgerlake.sources.tables import chain_slice

DATE_COL = "effective_date"
SILVER_LOOKBACK = dt.timedelta(minutes=5)
EVENT_KEY = ("migration_id", "event_id")
# Tables in which a warehouse keeps the runs that ended, and the dates on which each run changed something.
RUNS, CHANGED_DATES = "refresh_runs", "refresh_dates"


@dataclass(frozen=True)
class TableSpec:
    """A stored table, the columns that name its rows within an update, and its order within files."""

    name: str
    keys: tuple[str, ...] = EVENT_KEY
    sort_by: tuple[str, ...] = ()


# Gold tables built from the silver tables.
CATALOG: tuple[TableSpec, ...] = (
    TableSpec("fact_updates", ("migration_id",)),
    TableSpec("fact_events", sort_by=("choice", "event_id")),
    TableSpec("fact_transfers", (*EVENT_KEY, "output_index"), sort_by=("sender",)),
    TableSpec("fact_transfer_summary"),
    TableSpec("fact_balance_changes"),
    TableSpec("fact_amulet_locks"),
    TableSpec("fact_amulet_unlocks"),
    TableSpec("fact_app_reward_coupons"),
    TableSpec("fact_app_rewards"),
    TableSpec("fact_round_opens"),
    TableSpec("fact_round_closes"),
    TableSpec("validator_onboarding_requests"),
    TableSpec("validator_onboarding_events"),
    TableSpec("onboarding_request_expirations"),
    TableSpec("validator_offboarding_events"),
    TableSpec("validator_activity"),
    TableSpec("fact_validator_rewards"),
    TableSpec("vote_requests"),
    TableSpec("vote_results"),
    TableSpec("votes_cast"),
)


# Tables built from other stored tables and the price, asset and label sources.
DERIVED = (
    "prices_hourly", "asset_metadata", "dim_labels", "token_transfers_usd", "cex_flows",
    "amulet_lock_lifecycle", "validator_onboarding_lifecycle",
)

# Columns that a stored table holds beside the published ones (and beside VARIANT columns).
UNPUBLISHED = {
    "silver_events": ("contract_id",),
    "onboarding_request_expirations": ("exercise_result",),
    "amulet_lock_lifecycle": ("created_at", "signatories", "observers"),
}
_AUDIT = ("inserted_timestamp", "modified_timestamp", "_inserted_timestamp", "_invocation_id", DATE_COL)


def _dated(df: DataFrame) -> DataFrame:
    return df.withColumn(DATE_COL, F.to_date(F.col("effective_at")))


def _undated(df: DataFrame) -> DataFrame:
    return df.drop(DATE_COL) if DATE_COL in df.columns else df


@dataclass(frozen=True)
class Changes:
    """Ids of updates to build anew, and all dates that their old and new rows are on."""

    ids: DataFrame
    dates: set


@dataclass(frozen=True)
class Run:
    """One refresh of a warehouse; ``since`` is the time of the last one that ended, None for a first build."""

    spark: SparkSession
    warehouse: str
    ctx: RunContext
    since: dt.datetime | None
    rows: dict[str, int] = field(default_factory=dict)
    new_rows: dict[str, int] = field(default_factory=dict)

    def path(self, table: str) -> str:
        return f"{self.warehouse}/{table}"

    def stored(self, table: str, schema) -> DataFrame:
        """A stored table by its known schema: one without rows has no data files."""
        return self.spark.read.schema(schema).parquet(self.path(table))

    def written(self, table: str, schema):
        """Note how many rows a table holds now; in a first build all of them are new."""
        self.rows[table] = self.stored(table, schema).count()
        if self.since is None:
            self.new_rows[table] = self.rows[table]
        return table, schema

    def observe(self, table: str) -> inc.Observer:
        """Count the rows of a table that are new, by their published columns."""

        def note(old: DataFrame | None, new: DataFrame, *groups) -> None:
            hidden = (*UNPUBLISHED.get(table, ()), *_AUDIT)
            self.new_rows[table] = inc.count_new(old, new, [c for c in public(new).columns if c not in hidden], *groups)

        return note

    def replace(self, table: str, batch: DataFrame, changes: Changes, keys: list[str], sort_by: list[str], group: list[str] | None = None, **options):
        """Put a batch in place of the changed updates' rows, or store it as the whole table in a first build."""
        if self.since is None:
            # A narrow projection of a table laid out by date keeps its layout without an exchange.
            inc.write_table(batch, self.path(table), DATE_COL, sort_by, shuffle=table.startswith("silver"))
        else:
            self.new_rows[table] = 0
            inc.replace_groups(
                self.spark, self.path(table), batch, changes.ids, group or ["update_id"], keys, DATE_COL, sort_by,
                target=self.stored(table, batch.schema), within=changes.dates, observe=self.observe(table), **options,
            )
        return self.written(table, batch.schema)

    def rewrite(self, table: str, rows: DataFrame):
        """Store a table whole."""
        if self.since is None:
            inc.write_table(rows, self.path(table))
        else:
            inc.replace_table(self.spark, rows, self.path(table), observe=self.observe(table))
        return self.written(table, rows.schema)


def _refresh_silver(run: Run, raw: DataFrame) -> tuple[DataFrame, DataFrame, Changes]:
    """Put newly loaded raw rows into the silver tables; returns both tables and what changed.

    Rows loaded up to five minutes before the last run are read again. They are
    de-duplicated before the events are exploded, and replace all that was stored of
    their updates. The dates of the changes are noted first, so that a run after a
    broken one still knows where old rows were.
    """
    spark, ctx = run.spark, run.ctx
    changed = inc.changed_since(raw, run.since, "inserted_timestamp", SILVER_LOOKBACK)
    # The de-duplicated batch feeds both silver tables; keep it rather than
    # re-running the window and the JSON parse for each write.
    deduped = dedupe_updates(changed).persist(StorageLevel.MEMORY_AND_DISK)
    ups, evs = _dated(updates_from_deduped(deduped, ctx)), _dated(explode_events(deduped, ctx))
    copies = deduped.select(*UPDATE_KEY)
    changes = Changes(copies, set())
    if run.since is not None:
        work_dir(spark)
        copies = copies.checkpoint()
        ids = copies.select("update_id").distinct().checkpoint()
        mine = inc.join_groups(run.stored("silver_updates", ups.schema), ids, ["update_id"], "left_semi")
        dates = mine.select(DATE_COL).union(ups.select(DATE_COL)).distinct()
        dates.withColumn("run_ts", ts_lit(ctx.run_ts)).coalesce(1).write.mode("append").parquet(run.path(CHANGED_DATES))
        noted = spark.read.schema(f"{DATE_COL} date, run_ts timestamp_ntz").parquet(run.path(CHANGED_DATES))
        changes = Changes(ids, inc.dates_of(noted.filter(F.col("run_ts") > ts_lit(run.since)), DATE_COL))
    own = Changes(copies, changes.dates)
    # Silver updates carry the time of their last change in both audit columns.
    run.replace("silver_updates", ups, own, UPDATE_KEY, ["update_id"], UPDATE_KEY, keep_first=False)
    run.replace("silver_events", evs, own, [*UPDATE_KEY, "event_id"], ["choice", "event_id"], UPDATE_KEY)
    deduped.unpersist()
    return run.stored("silver_updates", ups.schema), run.stored("silver_events", evs.schema), changes


def _changed_rows(run: Run, ups: DataFrame, evs: DataFrame, changes: Changes, path: str) -> tuple[DataFrame, DataFrame]:
    """All that the silver tables hold of the changed updates; events are stored under ``path`` for the tables built from them.

    An update can arrive again under a later migration, and some tables join
    within an update, so its rows under every migration belong to the batch.
    """
    if run.since is None:
        return ups, evs
    near = inc.on_dates(DATE_COL, changes.dates)
    mine = inc.join_groups(ups.filter(near), changes.ids, ["update_id"], "left_semi")
    inc.join_groups(evs.filter(near), changes.ids, ["update_id"], "left_semi").write.option("compression", inc.COMPRESSION).parquet(path)
    return mine, run.spark.read.schema(evs.schema).parquet(path)


def _refresh_gold(run: Run, spec: TableSpec, ups: DataFrame, evs: DataFrame, changes: Changes):
    """Build one gold table's rows of the changed updates from their silver rows."""
    model = LedgerModel(run.spark, None, run.ctx, events=_undated(evs))
    model.silver_updates = _undated(ups)
    return run.replace(spec.name, _dated(getattr(model, spec.name)), changes, ["update_id", *spec.keys], list(spec.sort_by))


def _refresh_prices(run: Run, source: DataFrame):
    """Prices: the newest version of every hour with source rows modified since the last run, merged by id."""
    hourly = prices_hourly(inc.changed_since(source, run.since), run.ctx)
    target = inc.read_if_exists(run.spark, run.path("prices_hourly"))
    return run.rewrite("prices_hourly", hourly if target is None else inc.upsert(target, hourly, ["ez_prices_hourly_id"]))


def _refresh_labels(run: Run, source: DataFrame):
    """Labels: replace all rows of changed addresses, then drop every flagged address."""
    labels = dim_labels(source, run.ctx)
    target = inc.read_if_exists(run.spark, run.path("dim_labels"))
    if target is None:
        return run.rewrite("dim_labels", labels)
    native = chain_slice(source, run.ctx.native_chain)
    changed = inc.changed_since(native, run.since)
    merged = inc.delete_insert(target, labels.join(changed, "address", "left_semi"), ["address"])
    return run.rewrite("dim_labels", inc.apply_tombstones(merged, native, "address", "_is_deleted"))


def _also(changes: Changes, rows: DataFrame) -> Changes:
    """The changes, and the updates that ``rows`` belong to."""
    dates = inc.dates_of(rows, DATE_COL)
    if not dates:
        return changes
    return Changes(changes.ids.union(rows.select("update_id")).distinct().checkpoint(), changes.dates | dates)


def _of(table: DataFrame, changes: Changes, run: Run) -> DataFrame:
    """The table's rows of the changed updates; all rows in a first build."""
    if run.since is None:
        return table
    return inc.join_groups(table.filter(inc.on_dates(DATE_COL, changes.dates)), changes.ids, ["update_id"], "left_semi")


def _refresh_valued(run: Run, model: LedgerModel, schemas: dict, changes: Changes):
    """Priced transfers, then exchange flows, of changed updates, of hours with changed prices and of relabelled addresses."""
    keys, prices, labels = ["update_id", *EVENT_KEY, "output_index"], *(run.stored(t, schemas[t]) for t in ("prices_hourly", "dim_labels"))
    transfers = run.stored("fact_transfers", schemas["fact_transfers"])
    if run.since is not None:
        hours = inc.changed_since(chain_slice(model.token_prices, run.ctx.native_chain), run.since).select(F.col("hour").alias("_hour"))
        changes = _also(changes, transfers.join(hours, hour_floor("effective_at") == F.col("_hour"), "left_semi"))
    priced = _dated(token_transfers_usd(_undated(_of(transfers, changes, run)), prices, run.ctx))
    done = [run.replace("token_transfers_usd", priced, changes, keys, ["sender"])]
    stored = run.stored("token_transfers_usd", priced.schema)
    if run.since is not None:
        changed = inc.changed_since(chain_slice(model.address_labels, run.ctx.native_chain), run.since).select("address").distinct().checkpoint()
        if not changed.isEmpty():
            parties = stored.select("update_id", DATE_COL, F.explode(F.array_distinct(F.array("sender", "receiver"))).alias("address"))
            changes = _also(changes, parties.join(changed, "address", "left_semi"))
    flows = _dated(cex_flows(_undated(_of(stored, changes, run)), labels))
    done.append(run.replace("cex_flows", flows, changes, keys, ["exchange_name"]))
    return done


def _refresh_lifecycles(run: Run, schemas: dict):
    """Locks and validator terms: statuses depend on the instant they are judged at, so both tables are stored whole."""
    model = LedgerModel(run.spark, None, run.ctx)
    for name in (
        "fact_amulet_locks", "fact_amulet_unlocks", "validator_onboarding_requests", "validator_onboarding_events",
        "onboarding_request_expirations", "validator_offboarding_events",
    ):
        model.__dict__[name] = _undated(run.stored(name, schemas[name]))
    return [run.rewrite(name, getattr(model, name)) for name in ("amulet_lock_lifecycle", "validator_onboarding_lifecycle")]


# Independent tables built at the same time, as concurrent Spark jobs on one
# session; each still runs distributed, this only overlaps their scheduling.
DEFAULT_PARALLEL_TABLES = 8


def refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse: str,
    ctx: RunContext = DEFAULT_CONTEXT,
    parallel_tables: int = DEFAULT_PARALLEL_TABLES,
    raw: DataFrame | None = None,
    loaded_before: dt.datetime | None = None,
) -> DataFrame:
    """Build or update every silver and gold table under ``warehouse``; returns ``table, path, rows, new_rows``.

    The first run over an empty warehouse is a full build; later runs merge only
    what was loaded since the last one. Silver runs first; the gold tables and
    dimensions, which depend only on stored silver tables and the inputs, are then
    refreshed ``parallel_tables`` at a time; priced transfers, flows and lifecycles
    follow the tables that they are built from. With ``loaded_before`` the sources
    hold only what had been loaded by then; ``raw`` replaces the landed raw update
    table. new_rows counts the rows that a table did not hold before the run.
    """
    runs = inc.read_if_exists(spark, f"{warehouse}/{RUNS}")
    since = runs.filter(F.col("run_ts") < ts_lit(ctx.run_ts)).agg(F.max("run_ts")).first()[0] if runs is not None else None
    run = Run(spark, warehouse, ctx, since)
    model = LedgerModel(spark, data_dir, ctx, raw=raw, loaded_before=loaded_before)
    ups, evs, changes = _refresh_silver(run, model.raw)
    with scratch_path(spark, "changed_events") as path, ThreadPoolExecutor(max_workers=max(1, parallel_tables)) as pool:
        own_ups, own_evs = _changed_rows(run, ups, evs, changes, path)
        tasks = [pool.submit(_refresh_gold, run, spec, own_ups, own_evs, changes) for spec in CATALOG]
        tasks.append(pool.submit(_refresh_prices, run, model.token_prices))
        tasks.append(pool.submit(run.rewrite, "asset_metadata", asset_metadata(model.native_assets, ctx)))
        tasks.append(pool.submit(_refresh_labels, run, model.address_labels))
        schemas = {"silver_updates": ups.schema, "silver_events": evs.schema} | dict(task.result() for task in tasks)
        valued, lifecycles = pool.submit(_refresh_valued, run, model, schemas, changes), pool.submit(_refresh_lifecycles, run, schemas)
        schemas |= dict(valued.result() + lifecycles.result())
    spark.range(1).select(ts_lit(ctx.run_ts).alias("run_ts")).write.mode("append").parquet(f"{warehouse}/{RUNS}")

    done = [(name, run.path(name), run.rows[name], run.new_rows[name]) for name in schemas]
    return spark.createDataFrame(done, "table string, path string, rows bigint, new_rows bigint")
