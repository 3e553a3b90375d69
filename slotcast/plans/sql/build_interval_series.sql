-- uses: in_hours_calls
WITH grid AS (
    SELECT queue_id, unnest(range(
        min(time_stamp)::DATE::TIMESTAMP, max(time_stamp)::DATE + INTERVAL 1 DAY, INTERVAL 15 MINUTE
    )) AS interval_start
    FROM in_hours_calls
    GROUP BY queue_id
), slots AS (
    SELECT g.queue_id, g.interval_start, count(c.time_stamp) AS volume, avg(c.handle_time) AS aht
    FROM grid g
    LEFT JOIN in_hours_calls c
        ON c.queue_id IS NOT DISTINCT FROM g.queue_id AND c.interval_start = g.interval_start
    WHERE hour(g.interval_start) BETWEEN 9 AND 16
    GROUP BY ALL
)
SELECT queue_id, '15m' AS period, interval_start, volume, aht FROM slots
UNION ALL
SELECT queue_id, hours || 'h', time_bucket(to_hours(hours), interval_start), sum(volume)::BIGINT,
    sum(aht * volume) FILTER (volume > 0) / sum(volume) FILTER (volume > 0 AND aht IS NOT NULL)
FROM (SELECT *, unnest([1, 4, 8]) AS hours FROM slots)
GROUP BY ALL
