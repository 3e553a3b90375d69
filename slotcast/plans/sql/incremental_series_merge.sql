-- uses: build_interval_series, in_hours_calls
SELECT s.*, l.last_load
FROM build_interval_series s
LEFT JOIN (
    SELECT queue_id, period, time_bucket(to_minutes(minutes), time_stamp) AS bucket,
        date_trunc('week', max(received_at))::DATE AS last_load
    FROM (
        SELECT *, unnest(['15m', '1h', '4h', '8h']) AS period, unnest([15, 60, 240, 480]) AS minutes
        FROM in_hours_calls
    )
    GROUP BY ALL
) l ON l.queue_id IS NOT DISTINCT FROM s.queue_id AND l.period = s.period
    AND l.bucket = s.interval_start
