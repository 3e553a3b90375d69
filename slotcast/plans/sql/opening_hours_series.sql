-- uses: clean_calls
WITH calls AS (
    SELECT c.*, time_bucket(INTERVAL 15 MINUTE, time_stamp) AS interval_start,
        coalesce(q.opens, 540) AS opens, coalesce(q.closes, 1020) AS closes
    FROM clean_calls c
    LEFT JOIN (
        SELECT queue_id, coalesce(opens_minute, 540) AS opens, coalesce(closes_minute, 1020) AS closes
        FROM call_queues
        WHERE 0 <= opens AND opens < closes AND closes <= 1440
    ) q USING (queue_id)
    WHERE hour(time_stamp) * 60 + minute(time_stamp)
        BETWEEN coalesce(q.opens, 540) AND coalesce(q.closes, 1020) - 1
), grid AS (
    SELECT queue_id, opens, closes, unnest(range(
        min(time_stamp)::DATE::TIMESTAMP, max(time_stamp)::DATE + INTERVAL 1 DAY, INTERVAL 15 MINUTE
    )) AS interval_start
    FROM calls
    GROUP BY queue_id, opens, closes
)
SELECT g.queue_id, g.interval_start, count(c.time_stamp) AS volume,
    avg(talk_time) FILTER (answered = 'Y' AND talk_time > 0) AS aht
FROM grid g
LEFT JOIN calls c
    ON c.queue_id IS NOT DISTINCT FROM g.queue_id AND c.interval_start = g.interval_start
WHERE hour(g.interval_start) * 60 + minute(g.interval_start) BETWEEN g.opens - 14 AND g.closes - 1
GROUP BY ALL
