-- uses: split_features
SELECT queue_id, period, interval_start, split,
    unnest(['volume', 'AHT']) AS target,
    unnest([volume, aht]) AS actual,
    unnest([volume_lag1, aht_lag1]) AS naive,
    unnest([volume_lag_week, aht_lag_week]) AS seasonal
FROM split_features
