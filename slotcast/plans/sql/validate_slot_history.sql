SELECT * FROM (
    SELECT queue_id, interval_start, unnest([
        if(interval_start <> time_bucket(INTERVAL 15 MINUTE, interval_start), 'off_grid', NULL),
        if(hour(interval_start) NOT BETWEEN 9 AND 16, 'out_of_hours', NULL),
        if(volume < 0, 'negative_volume', NULL),
        if(NOT isfinite(aht), 'aht_not_finite', NULL),
        if(isfinite(aht) AND aht <= 0, 'aht_not_positive', NULL),
        if(isfinite(aht) AND volume <= 0, 'aht_without_calls', NULL)
    ]) AS problem, volume
    FROM slot_history
)
WHERE problem IS NOT NULL
