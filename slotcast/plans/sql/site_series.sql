-- uses: finite_slots
SELECT site, date_trunc('hour', interval_start) AS interval_start,
    count(DISTINCT queue_id) AS queues, sum(volume)::BIGINT AS volume,
    sum(aht * volume) FILTER (volume > 0)
        / sum(volume) FILTER (volume > 0 AND aht IS NOT NULL) AS aht
FROM finite_slots
LEFT JOIN call_queues USING (queue_id)
GROUP BY 1, 2
