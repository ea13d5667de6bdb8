"""Prices, labels and exchange-flow classification on made-up rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ledgerlake.plans.dimensions import dim_labels, prices_hourly
from ledgerlake.plans.valued import cex_flows, token_transfers_usd

H = dt.datetime(2025, 10, 1, 12)
PRICE_SCHEMA = ("hour timestamp_ntz, symbol string, name string, decimals int, price double, blockchain string, "
                "is_deprecated boolean, is_imputed boolean, modified_timestamp timestamp_ntz")
LABEL_SCHEMA = ("blockchain string, address string, creator string, label_type string, label_subtype string, "
                "address_name string, project_name string, _is_deleted boolean, labels_combined_id string, "
                "inserted_timestamp timestamp_ntz, modified_timestamp timestamp_ntz")
TRANSFER_SCHEMA = ("update_id string, migration_id bigint, record_time timestamp_ntz, effective_at timestamp_ntz, "
                   "event_id string, event_index bigint, choice string, output_index bigint, sender string, provider string, "
                   "receiver string, amount decimal(38,10), receiver_fee_ratio decimal(38,10), tx_kind string, "
                   "fact_transfer_id string, inserted_timestamp timestamp_ntz, modified_timestamp timestamp_ntz, lock string")


def test_prices_hourly_latest_version_per_native_hour(spark):
    m = lambda h: H + dt.timedelta(hours=h)
    rows = [
        (H, "AMT", "Amulet", 10, 0.10, "amuletnet", False, False, m(1)),
        (H, "AMT", "Amulet", 10, 0.11, "amuletnet", False, False, m(2)),
        (H, "AMT-OLD", "Old", 10, 0.50, "amuletnet", True, False, m(3)),
        (m(1), "AMT", "Amulet", 10, 0.20, "amuletnet", False, True, m(1)),
        (m(1), "AMT", "Amulet", 10, 0.25, "amuletnet", False, True, m(1)),
        (m(2), "OST", "Other", 18, 9.0, "ostrana", False, False, m(2)),
    ]
    got = {r.hour: r for r in prices_hourly(spark.createDataFrame(rows, PRICE_SCHEMA)).collect()}
    assert set(got) == {H, m(1)}
    assert got[H].symbol == "AMT-OLD" and got[H].price == 0.5 and got[H].is_deprecated
    assert got[m(1)].price == 0.25
    assert all(r.is_native and r.token_is_verified and r.token_address is None for r in got.values())


def labels(spark):
    t = H
    rows = [
        ("amuletnet", "ex-a::1", "team", "cex", "hot", "a", "alpha", False, "1", t, t),
        ("amuletnet", "ex-a::2", "team", "cex", "hot", "a2", "alpha", False, "2", t, t),
        ("amuletnet", "ex-b::1", "team", "cex", "hot", "b", "beta", False, "3", t, t),
        ("amuletnet", "ex-n::1", "team", "cex", "hot", "n", None, False, "4", t, t),
        ("amuletnet", "ex-d::1", "team", "cex", "hot", "d", "delta", False, "5", t, t),
        ("amuletnet", "ex-d::1", "other", "cex", "hot", "d", "delta", True, "6", t, t),
        ("amuletnet", "val::1", "team", "validator", "sv", "v", "val", False, "7", t, t),
        ("ostrana", "ex-c::1", "team", "cex", "hot", "c", "gamma", False, "8", t, t),
    ]
    return dim_labels(spark.createDataFrame(rows, LABEL_SCHEMA))


def test_dim_labels_drops_any_flagged_address(spark):
    got = {r.address for r in labels(spark).collect()}
    assert got == {"ex-a::1", "ex-a::2", "ex-b::1", "ex-n::1", "val::1"}


def test_cex_flow_directions(spark):
    def t(i, s, r, amount="1.5"):
        return (f"u{i}", 3, H, H, f"u{i}:0", 0, "AmuletRules_Transfer", 0, s, "prov", r, Decimal(amount), None, None, f"k{i}", H, H, None)
    rows = [
        t(1, "ex-a::1", "user::1"),   # withdrawal
        t(2, "user::1", "ex-b::1"),   # deposit
        t(3, "ex-a::1", "ex-a::2"),   # internal
        t(4, "ex-a::1", "ex-b::1"),   # inter-exchange
        t(5, "ex-n::1", "ex-a::1"),   # both, one unnamed
        t(6, "user::1", "user::2"),   # no exchange
        t(7, "ex-d::1", "user::1"),   # deleted label
        t(8, "val::1", "user::1"),    # not an exchange label
    ]
    transfers = spark.createDataFrame(rows, TRANSFER_SCHEMA)
    prices = prices_hourly(spark.createDataFrame([(H, "AMT", "Amulet", 10, 0.333, "amuletnet", False, False, H)], PRICE_SCHEMA))
    priced = token_transfers_usd(transfers, prices)
    assert {r.update_id: r.amount_usd for r in priced.collect()}["u1"] == 0.5
    got = {r.update_id: r for r in cex_flows(priced, labels(spark)).collect()}
    assert set(got) == {"u1", "u2", "u3", "u4", "u5"}
    assert got["u1"].direction == "withdrawal" and got["u1"].exchange_name == "alpha"
    assert got["u2"].direction == "deposit" and got["u2"].exchange_name == "beta"
    assert got["u3"].direction == "internal_transfer"
    assert got["u4"].direction == "inter_exchange_transfer" and got["u4"].inter_exchange_transfer_receiving_exchange == "beta"
    assert got["u5"].direction is None and got["u5"].exchange_name == "alpha"


def test_price_join_uses_exact_hour_only(spark):
    rows = [("u1", 3, H, H + dt.timedelta(minutes=59), "u1:0", 0, "AmuletRules_Transfer", 0, "a", "p", "b",
             Decimal("2"), None, None, "k", H, H, None),
            ("u2", 3, H, H + dt.timedelta(hours=1), "u2:0", 0, "AmuletRules_Transfer", 0, "a", "p", "b",
             Decimal("2"), None, None, "k2", H, H, None)]
    prices = prices_hourly(spark.createDataFrame([(H, "AMT", "Amulet", 10, 0.125, "amuletnet", False, False, H)], PRICE_SCHEMA))
    got = {r.update_id: r for r in token_transfers_usd(spark.createDataFrame(rows, TRANSFER_SCHEMA), prices).collect()}
    assert got["u1"].amount_usd == 0.25 and got["u1"].amount_raw == got["u1"].amount
    assert got["u2"].price is None and got["u2"].amount_usd is None
