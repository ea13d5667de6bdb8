"""Results do not depend on the session time zone (all times are UTC wall-clock values)."""

from __future__ import annotations

from ledgerlake import jobs


def test_hour_buckets_ignore_session_zone(spark, sf001):
    base = sorted(tuple(r) for r in jobs.update_throughput_hourly(spark, sf001).collect())
    priced = sorted((r.event_id, r.output_index, r.price, r.modified_timestamp) for r in jobs.token_transfers_usd(spark, sf001).collect())
    locks = sorted(tuple(r) for r in jobs.lock_status_summary(spark, sf001).collect())
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        assert sorted(tuple(r) for r in jobs.update_throughput_hourly(spark, sf001).collect()) == base
        assert sorted((r.event_id, r.output_index, r.price, r.modified_timestamp) for r in jobs.token_transfers_usd(spark, sf001).collect()) == priced
        assert sorted(tuple(r) for r in jobs.lock_status_summary(spark, sf001).collect()) == locks
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
