"""Physical plans: no Python UDFs or Cartesian products, and no exchange where array functions suffice."""

from __future__ import annotations

import re

import pytest

from ledgerlake import jobs
from ledgerlake.model import LedgerModel
from ledgerlake.plans.governance import vote_results
from ledgerlake.plans.ledger import fact_transfer_summary

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF")

PLAIN_JOBS = [
    "fact_transfers", "fact_transfer_summary", "token_transfers_usd", "cex_flows", "cex_daily_flows", "votes_cast",
    "vote_results", "amulet_lock_lifecycle", "validator_onboarding_lifecycle", "contract_lifecycle",
    "party_activity_summary", "volume_by_label_type", "top_receivers_usd", "ingest_lag", "feed_status",
    "page_cursors", "updates_after", "files_with_load_time", "check_sequential_rounds", "sequence_gaps",
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLAIN_JOBS)
def test_no_python_or_cartesian(spark, sf001, name):
    text = plan_text(getattr(jobs, name)(spark, sf001))
    assert not [f for f in FORBIDDEN if f in text]


def test_array_function_tables_need_no_exchange(spark, sf001, tmp_path):
    events = LedgerModel(spark, sf001).events
    path = str(tmp_path / "events")
    events.write.parquet(path)
    stored = spark.read.parquet(path)
    for df in (fact_transfer_summary(stored), vote_results(stored)):
        assert "Exchange" not in plan_text(df)


def test_filters_reach_the_scan(spark, sf001, tmp_path):
    events = LedgerModel(spark, sf001).events
    path = str(tmp_path / "events2")
    events.write.parquet(path)
    text = plan_text(fact_transfer_summary(spark.read.parquet(path)))
    assert "PushedFilters: [IsNotNull(choice), EqualTo(choice,AmuletRules_Transfer)]" in text


@pytest.mark.parametrize(("name", "template"), [
    ("check_sequential_rounds", "IssuingMiningRound"), ("sequence_gaps", "IssuingMiningRound"), ("fact_round_closes", "SummarizingMiningRound"),
])
def test_only_updates_that_can_name_a_round_are_parsed(spark, sf001, name, template):
    text = plan_text(getattr(jobs, name)(spark, sf001))
    latest_copy = next(line for line in text.splitlines() if re.search(r"Filter .*_rank#\d+ = 1", line))
    assert re.search(rf"_rank#\d+ = 1\) AND \(Contains\(update_json#\d+, {template}\)", latest_copy)
    assert "parseJson" not in latest_copy.split("Contains(")[0]
