-- uses: feature_values, scaler_statistics
PIVOT (
    SELECT queue_id, period, interval_start, if(split = 'test', 'test', 'train') AS split,
        volume, aht, feature, (value - mean) / scale AS scaled
    FROM feature_values v
    JOIN scaler_statistics USING (period, feature)
    WHERE scaler = 'final' AND v.split <> 'unused'
)
ON feature IN (
    'year', 'month', 'hour', 'day_of_week', 'is_weekend', 'hour_sin', 'hour_cos', 'dow_sin',
    'dow_cos', 'month_sin', 'month_cos', 'volume_lag1', 'volume_lag2', 'aht_lag1', 'aht_lag2',
    'volume_lag_day', 'aht_lag_day', 'volume_lag_week', 'aht_lag_week', 'volume_roll_mean_4',
    'aht_roll_mean_4', 'aht_roll_mean_8', 'aht_roll_std_4', 'volume_roll_std_4',
    'aht_roll_median_2', 'aht_roll_median_4', 'aht_roll_median_8', 'aht_roll_median_16',
    'aht_roll_median_32'
)
USING first(scaled)
