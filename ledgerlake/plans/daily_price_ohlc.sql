-- Daily OHLC of the hourly price.
WITH prices_hourly AS (
    SELECT hour, CAST(NULL AS VARCHAR) AS token_address, symbol, name, decimals, CAST(price AS DOUBLE) AS price, blockchain,
           true AS is_native, is_deprecated, is_imputed, true AS token_is_verified,
           md5(concat_ws('-', '_dbt_utils_surrogate_key_null_', strftime(hour, '%Y-%m-%d %H:%M:%S.%g'))) AS ez_prices_hourly_id,
           TIMESTAMP '2025-12-02 00:00:00' AS inserted_timestamp, TIMESTAMP '2025-12-02 00:00:00' AS modified_timestamp
    FROM token_prices WHERE blockchain = 'amuletnet'
    QUALIFY row_number() OVER (PARTITION BY hour ORDER BY modified_timestamp DESC, price DESC, symbol DESC) = 1
)
SELECT CAST(hour AS DATE) AS day, arg_min(price, hour) AS open, max(price) AS high, min(price) AS low, arg_max(price, hour) AS close,
       count(*) AS n_hours, count(*) FILTER (WHERE is_imputed) AS n_imputed, count(*) FILTER (WHERE is_deprecated) AS n_deprecated
FROM prices_hourly GROUP BY 1
