-- Native asset descriptions.
SELECT CAST(NULL AS VARCHAR) AS token_address, asset_id, symbol, name, decimals, blockchain, true AS is_native, is_deprecated, true AS token_is_verified, md5('_dbt_utils_surrogate_key_null_') AS ez_asset_metadata_id, TIMESTAMP '2025-12-02 00:00:00' AS inserted_timestamp, TIMESTAMP '2025-12-02 00:00:00' AS modified_timestamp FROM native_assets WHERE blockchain = 'amuletnet'
