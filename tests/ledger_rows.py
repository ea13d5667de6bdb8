"""Builders for small, made-up ledger updates used by the tests.

All party ids, contract ids and amounts here are invented for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

RAW_SCHEMA = (
    "update_id string, migration_id bigint, record_time timestamp_ntz, update_json string, "
    "inserted_timestamp timestamp_ntz, _invocation_id string"
)

T0 = dt.datetime(2025, 10, 1, 12, 0, 0)


def iso(t: dt.datetime) -> str:
    return t.strftime("%Y-%m-%dT%H:%M:%S.%fZ")


def created(cid: str, template: str, args: dict, created_at: dt.datetime = T0, **extra) -> dict:
    ev = {
        "event_type": "created_event", "contract_id": cid, "template_id": f"pkg1:{template}",
        "package_name": "pkg", "create_arguments": args, "created_at": iso(created_at),
        "signatories": ["dso::1"], "observers": [],
    }
    ev.update(extra)
    return ev


def exercised(cid: str, choice: str, arg: dict | None = None, result: dict | None = None,
              template: str = "Splice.AmuletRules:AmuletRules", acting=("party::1",), children=(), consuming=False) -> dict:
    return {
        "event_type": "exercised_event", "contract_id": cid, "template_id": f"pkg1:{template}", "package_name": "pkg",
        "choice": choice, "choice_argument": arg or {}, "exercise_result": result or {}, "acting_parties": list(acting),
        "child_event_ids": list(children), "consuming": consuming, "interface_id": None,
    }


def update(uid: str, events: dict[int, dict], roots=(0,), migration: int = 3, effective_at: dt.datetime = T0,
           record_time: dt.datetime | None = None, no_roots: bool = False) -> dict:
    doc = {
        "update_id": uid, "migration_id": migration, "workflow_id": "", "command_id": "",
        "effective_at": iso(effective_at), "offset": "0", "synchronizer_id": "sync::1",
        "record_time": iso(record_time or effective_at),
        "events_by_id": {f"{uid}:{n}": ev for n, ev in events.items()},
    }
    if not no_roots:
        doc["root_event_ids"] = [f"{uid}:{n}" for n in roots]
    return doc


def raw_rows(spark: SparkSession, docs: list[tuple[dict, dt.datetime]] | list[dict], run: str = "run-a") -> DataFrame:
    """Raw ledger rows from update documents (optionally with their load time)."""
    rows = []
    for item in docs:
        doc, loaded = item if isinstance(item, tuple) else (item, T0 + dt.timedelta(hours=1))
        rt = dt.datetime.strptime(doc["record_time"], "%Y-%m-%dT%H:%M:%S.%fZ")
        rows.append((doc["update_id"], doc["migration_id"], rt, json.dumps(doc), loaded, run))
    return spark.createDataFrame(rows, RAW_SCHEMA)


def transfer(sender: str, outputs: list[dict], fees: list | None = None, meta: dict | None = None,
             summary: dict | None = None, context: dict | None = None) -> dict:
    s = {"amuletPrice": "0.15", "inputAmuletAmount": "20", "senderChangeAmount": "7.4", "senderChangeFee": "0.03",
         "holdingFees": "0.01", "outputFees": fees if fees is not None else [], "balanceChanges": []}
    s.update(summary or {})
    return exercised(
        "rules-1", "AmuletRules_Transfer",
        {"expectedDso": "dso::1", "transfer": {"sender": sender, "provider": "party::9", "inputs": [], "outputs": outputs},
         "context": context or {"openMiningRound": "round-7", "issuingMiningRounds": [[{"number": "5"}, "round-5"]]}},
        {"round": {"number": "7"}, "summary": s, "meta": {"values": meta or {}}, "senderChangeAmulet": "amulet-3"},
        acting=(sender,),
    )
