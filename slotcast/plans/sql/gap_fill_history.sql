-- uses: finite_slots
WITH regular AS (
    SELECT * FROM finite_slots
    WHERE hour(interval_start) BETWEEN 9 AND 16
        AND interval_start = time_bucket(INTERVAL 15 MINUTE, interval_start)
), grid AS (
    SELECT queue_id, unnest(range(
        min(interval_start)::DATE::TIMESTAMP,
        max(interval_start)::DATE + INTERVAL 1 DAY,
        INTERVAL 15 MINUTE
    )) AS interval_start
    FROM regular
    GROUP BY queue_id
)
SELECT queue_id, interval_start, coalesce(r.volume, 0) AS volume, aht, r.volume IS NULL AS filled
FROM grid
LEFT JOIN regular r USING (queue_id, interval_start)
WHERE hour(interval_start) BETWEEN 9 AND 16
