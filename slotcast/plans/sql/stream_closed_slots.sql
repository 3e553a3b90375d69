-- uses: in_hours_calls
SELECT queue_id, interval_start, count(*) AS volume, avg(handle_time) AS aht
FROM in_hours_calls
WHERE received_at <= interval_start + INTERVAL 75 MINUTE
GROUP BY ALL
