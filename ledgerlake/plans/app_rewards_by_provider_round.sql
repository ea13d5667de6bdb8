-- Coupons per round and provider.
WITH dedup AS (
    SELECT * FROM ledger_updates
    QUALIFY row_number() OVER (PARTITION BY update_id, migration_id ORDER BY inserted_timestamp DESC, update_json DESC) = 1
),
events AS (
    SELECT d.update_id, d.migration_id, d.record_time,
           CAST(replace(json_extract_string(d.update_json, '$.effective_at'), 'Z', '') AS TIMESTAMP) AS effective_at,
           CAST(json_extract(d.update_json, '$.root_event_ids') AS VARCHAR[]) AS root_event_ids,
           coalesce(list_contains(CAST(json_extract(d.update_json, '$.root_event_ids') AS VARCHAR[]), e.key), false) AS is_root_event,
           e.key AS event_id,
           CAST(replace(replace(e.key, d.update_id, ''), ':', '') AS BIGINT) AS event_index,
           json_extract_string(e.value, '$.event_type') AS event_type,
           json_extract_string(e.value, '$.choice') AS choice,
           json_extract_string(e.value, '$.template_id') AS template_id,
           json_extract_string(e.value, '$.contract_id') AS contract_id,
           d.inserted_timestamp AS _inserted_timestamp,
           e.value AS ev
    FROM dedup d, json_each(json_extract(d.update_json, '$.events_by_id')) e
),
coupons AS (
    SELECT update_id, migration_id, record_time, effective_at, event_id, event_index, CAST(json_extract_string(ev, '$.create_arguments.amount') AS DECIMAL(38,10)) AS coupon_amount, json_extract_string(ev, '$.create_arguments.provider') AS app_provider,
           json_extract_string(ev, '$.create_arguments.beneficiary') AS beneficiary, CAST(json_extract_string(ev, '$.create_arguments.featured') AS BOOLEAN) AS is_featured_app,
           CAST(json_extract_string(ev, '$.create_arguments.round.number') AS BIGINT) AS round_number, json_extract_string(ev, '$.create_arguments.dso') AS dso_party, event_type,
           contract_id AS coupon_contract_id, json_extract_string(ev, '$.package_name') AS package_name, template_id, CAST(replace(json_extract_string(ev, '$.created_at'), 'Z', '') AS TIMESTAMP) AS created_at,
           CAST(json_extract(ev, '$.signatories') AS VARCHAR[]) AS signatories, CAST(json_extract(ev, '$.observers') AS VARCHAR[]) AS observers, md5(concat_ws('-', coalesce(CAST(event_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'))) AS fact_app_reward_coupon_id, TIMESTAMP '2025-12-02 00:00:00' AS inserted_timestamp, TIMESTAMP '2025-12-02 00:00:00' AS modified_timestamp
    FROM events WHERE event_type = 'created_event' AND template_id LIKE '%AppRewardCoupon'
)
SELECT round_number, app_provider, is_featured_app, count(*) AS n_coupons, sum(coupon_amount) AS total_coupon_amount,
       count(DISTINCT beneficiary) AS n_beneficiaries
FROM coupons GROUP BY ALL
