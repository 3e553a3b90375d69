-- uses: history_series
SELECT * FROM history_series
UNION ALL
SELECT queue_id, period, min(candidate), NULL, NULL
FROM (
    SELECT queue_id, period, max(interval_start) AS last_start, unnest(range(
        max(interval_start)::DATE::TIMESTAMP,
        max(interval_start)::DATE + INTERVAL 2 DAY,
        INTERVAL 15 MINUTE
    )) AS candidate
    FROM history_series
    GROUP BY queue_id, period
)
WHERE candidate > last_start AND (period = '15m' OR minute(candidate) = 0) AND CASE period
    WHEN '4h' THEN hour(candidate) IN (8, 12, 16)
    WHEN '8h' THEN hour(candidate) IN (8, 16)
    ELSE hour(candidate) BETWEEN 9 AND 16 END
GROUP BY ALL
