-- uses: history_series
SELECT queue_id, date_trunc('month', interval_start)::DATE AS month_start,
    row_number() OVER (
        PARTITION BY queue_id, month_start ORDER BY volume DESC, interval_start
    )::INT AS position,
    interval_start, volume, aht
FROM history_series
WHERE period = '1h'
QUALIFY position <= 5
