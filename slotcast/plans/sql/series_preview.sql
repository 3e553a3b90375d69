-- uses: history_series
SELECT queue_id, period,
    row_number() OVER (PARTITION BY queue_id, period ORDER BY interval_start)::INT AS position,
    interval_start, volume, aht
FROM history_series
QUALIFY position <= 3
