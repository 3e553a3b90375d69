-- uses: featured_series
SELECT queue_id, interval_start, volume_lag1, aht_lag1, volume_roll_mean_4, volume_roll_std_4,
    aht_roll_mean_4, aht_roll_std_4, aht_roll_median_8
FROM featured_series
WHERE period = '15m'
