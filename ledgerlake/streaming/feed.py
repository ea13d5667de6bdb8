"""Structured Streaming refresh over landed API pages.

New page files are read as a file stream; each micro-batch is flattened,
reduced to one copy per update (the copy from the newest page wins: latest
``fetched_at``, then greatest ``page_id``), exploded into events and merged
into the stored silver event table *by update*, so a newer copy replaces all
events of the older one. The page rank is stored with the events, which
makes the merge order-independent and idempotent: a micro-batch re-run after
a failure, or a page landed twice, leaves the same table. No state store is
needed; the Parquet table is the state, laid out by effective date so a
batch rewrites only the dates it touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.context import DEFAULT_CONTEXT, RunContext, fresh_path, work_dir
from ledgerlake.operators import incremental as inc
from ledgerlake.operators.silver import explode_events, latest_per_key
from ledgerlake.plans.dimensions import dim_labels, prices_hourly
from ledgerlake.plans.ledger import fact_transfers
from ledgerlake.plans.valued import cex_flows, token_transfers_usd
from ledgerlake.sources.pages import flatten_pages, update_envelope
from ledgerlake.sources.tables import read_table

KEY = ["update_id", "migration_id"]
DATE_COL = "effective_date"

# Columns of the streamed silver event table, in order.
STREAM_EVENT_COLUMNS = [
    "update_id", "migration_id", "record_time", "effective_at", "is_root_event", "event_id", "event_index",
    "event_type", "choice", "template_id", "inserted_timestamp", "modified_timestamp",
]


# Columns of a landed page that the stream reads; other columns are ignored.
PAGE_SCHEMA = "page_id bigint, fetched_at timestamp_ntz, file_name string, response string"

#: Page files that one batch takes at most. A batch costs about the same for one page as for many.
FILES_PER_BATCH = 1000


def page_stream(spark: SparkSession, source_dir: str, name_glob: str = "*", files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """New landed page files under ``source_dir`` (Parquet rows of ``page_id, fetched_at, response, ...``).

    The schema is declared, so the stream can start before the first page lands.
    """
    return (
        spark.readStream.schema(PAGE_SCHEMA)
        .option("pathGlobFilter", name_glob)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )


def winning_copies(pages: DataFrame) -> DataFrame:
    """One copy per update among the given pages: newest ``fetched_at``, then greatest ``page_id``."""
    flat = flatten_pages(pages).select(
        *update_envelope(F.col("update")),
        F.col("update").alias("doc"),
        F.col("fetched_at").alias("_page_fetched_at"),
        F.col("page_id").alias("_page_id"),
    )
    return latest_per_key(flat, KEY, [F.col("_page_fetched_at").desc(), F.col("_page_id").desc()])


def merge_by_update(spark: SparkSession, path: str, rows: DataFrame, copies: DataFrame) -> None:
    """Replace the stored rows of every update whose batch copy ranks at least as high as any before.

    ``rows`` carry ``update_id, migration_id`` and the ``effective_date`` layout
    column; ``copies`` lists the batch's winning copy of each update, also of
    updates that produce no rows. A narrow table beside ``path`` keeps the rank of
    every copy that won and the date of its rows. So an older copy that lands later
    changes nothing, and replaced rows are found without searching the table:
    only the dates holding new or replaced rows are read and written.
    """
    if copies.isEmpty():
        return
    dated = rows.groupBy(*KEY).agg(F.struct(F.first(DATE_COL).alias("date")).alias("held"))
    ranked = copies.select(*KEY, F.struct("_page_fetched_at", "_page_id").alias("rank")).join(dated, KEY, "left")
    known = inc.read_if_exists(spark, f"{path}-copies")
    if known is None:
        known = spark.createDataFrame([], ranked.schema)
    before = known.join(ranked.select(*KEY), KEY, "left_semi").groupBy(*KEY)
    before = before.agg(F.max("rank").alias("best"), F.max_by("held", "rank").alias("replaced"))
    ranked = ranked.join(before, KEY, "left").filter(F.col("best").isNull() | (F.col("rank") >= F.col("best")))
    work_dir(spark)
    applied = ranked.drop("best").checkpoint()
    new_rows = rows.join(applied.select(*KEY), KEY, "left_semi")
    target = inc.read_if_exists(spark, path)
    if target is None:
        inc.write_table(new_rows, path, DATE_COL)
    else:
        held = applied.select(F.explode(F.array("held", "replaced")).alias("held")).where("held is not null")
        touched = inc.dates_of(held.select(F.col("held.date").alias(DATE_COL)), DATE_COL)
        kept = target.filter(inc.on_dates(DATE_COL, touched)).join(applied.select(*KEY), KEY, "left_anti")
        if touched:
            inc.replace_dates(spark, target, kept.unionByName(new_rows.select(*target.columns)), touched, path, DATE_COL)
    applied.drop("replaced").hint("rebalance").write.mode("append").parquet(f"{path}-copies")


def events_of(copies: DataFrame, ctx: RunContext) -> DataFrame:
    """Silver event rows of the winning copies, stamped with the batch's processing time."""
    ev = explode_events(copies.withColumn("inserted_timestamp", F.lit(None).cast("timestamp_ntz")), ctx)
    now = F.current_timestamp().cast("timestamp_ntz")
    return ev.join(copies.select(*KEY, "_page_fetched_at", "_page_id"), KEY).select(
        *[c for c in STREAM_EVENT_COLUMNS if c not in ("inserted_timestamp", "modified_timestamp")],
        now.alias("inserted_timestamp"), now.alias("modified_timestamp"),
        "_page_fetched_at", "_page_id", "event_json", F.to_date("effective_at").alias(DATE_COL),
    )


def refresh_batch(spark: SparkSession, events_path: str, pages: DataFrame, ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """Merge one batch of landed pages into the silver event table; returns the batch's winning copies."""
    copies = winning_copies(pages).persist()
    merge_by_update(spark, events_path, events_of(copies, ctx).drop("event_json"), copies)
    return copies


def run_stream(spark: SparkSession, source: DataFrame, handler, checkpoint: str) -> None:
    """Process every available file once (``availableNow``) with checkpointed progress."""
    q = source.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def stream_refresh(
    spark: SparkSession,
    source_dir: str,
    events_path: str,
    checkpoint: str,
    name_glob: str = "*",
    ctx: RunContext = DEFAULT_CONTEXT,
) -> DataFrame:
    """Run the page stream into the silver event table until caught up; returns the table."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        copies = refresh_batch(spark, events_path, batch, ctx)
        copies.unpersist()

    run_stream(spark, page_stream(spark, source_dir, name_glob), handle, checkpoint)
    table = inc.read_if_exists(spark, events_path)
    if table is None:
        return events_of(winning_copies(spark.createDataFrame([], PAGE_SCHEMA)), ctx).select(*STREAM_EVENT_COLUMNS)
    return table.select(*STREAM_EVENT_COLUMNS)


# ------------------------------------------------------------ exchange flows

NETFLOW_COLUMNS = ["exchange_name", "deposit_amount", "withdrawal_amount", "net_amount", "deposit_usd", "withdrawal_usd"]


def netflow_totals(flows: DataFrame) -> DataFrame:
    """Per exchange: deposits, withdrawals (native and USD) and net native flow."""
    dep = F.col("direction") == "deposit"
    wd = F.col("direction") == "withdrawal"
    zero = F.lit(0).cast("decimal(38,10)")
    agg = flows.groupBy("exchange_name").agg(
        F.coalesce(F.sum(F.when(dep, F.col("amount"))), zero).cast("decimal(38,10)").alias("deposit_amount"),
        F.coalesce(F.sum(F.when(wd, F.col("amount"))), zero).cast("decimal(38,10)").alias("withdrawal_amount"),
        F.coalesce(F.sum(F.when(dep, F.col("amount_usd"))), F.lit(0.0)).alias("deposit_usd"),
        F.coalesce(F.sum(F.when(wd, F.col("amount_usd"))), F.lit(0.0)).alias("withdrawal_usd"),
    )
    net = (F.col("deposit_amount").cast("decimal(37,10)") - F.col("withdrawal_amount").cast("decimal(37,10)")).cast("decimal(38,10)")
    return agg.withColumn("net_amount", net).select(*NETFLOW_COLUMNS)


def stream_cex_netflow(
    spark: SparkSession,
    source_dir: str,
    prices: DataFrame,
    labels: DataFrame,
    work: str,
    name_glob: str = "*",
    ctx: RunContext = DEFAULT_CONTEXT,
) -> DataFrame:
    """Maintain per-exchange net flows from the page stream; returns the totals table.

    Each batch merges its winning update copies into the event table and
    their exchange-flow rows into a flow table (both by update, as above),
    then rewrites the small totals table from the flow table, so a re-run
    batch cannot count a transfer twice.
    """
    events_path, flows_path, totals_path = f"{work}/events", f"{work}/flows", f"{work}/totals"
    hourly = prices_hourly(prices, ctx)
    exch = dim_labels(labels, ctx)

    def handle(batch: DataFrame, batch_id: int) -> None:
        copies = refresh_batch(spark, events_path, batch, ctx)
        ev = events_of(copies, ctx)
        flows = cex_flows(token_transfers_usd(fact_transfers(ev, ctx), hourly, ctx), exch)
        ranked = flows.join(copies.select(*KEY, "_page_fetched_at", "_page_id"), KEY).withColumn(
            DATE_COL, F.to_date("effective_at")
        )
        merge_by_update(spark, flows_path, ranked, copies)
        copies.unpersist()
        stored = inc.read_if_exists(spark, flows_path)
        if stored is not None:
            inc.replace_table(spark, netflow_totals(stored), totals_path)

    run_stream(spark, page_stream(spark, source_dir, name_glob), handle, f"{work}/_checkpoint")
    totals = inc.read_if_exists(spark, totals_path)
    if totals is None:
        empty = spark.createDataFrame([], "exchange_name string, direction string, amount decimal(38,10), amount_usd double")
        return netflow_totals(empty)
    return totals


# ------------------------------------------------- jobs over a landed folder

def pages_glob(data_dir: str) -> str:
    """Where a stream finds the ``feed_pages`` table, be it one file or a folder of part files."""
    return f"{data_dir.rstrip('/')}/feed_pages*.parquet"


def stream_refresh_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the ``feed_pages`` table of a landed folder into a new silver event table."""
    work = fresh_path(spark, "stream_refresh")
    return stream_refresh(spark, pages_glob(data_dir), f"{work}/events", f"{work}/_checkpoint")


def stream_cex_netflow_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the ``feed_pages`` table of a landed folder into new exchange net-flow totals."""
    work = fresh_path(spark, "stream_cex_netflow")
    return stream_cex_netflow(
        spark, pages_glob(data_dir), read_table(spark, data_dir, "token_prices"), read_table(spark, data_dir, "address_labels"), work,
    )
