-- uses: finite_slots
SELECT queue_id, '15m' AS period, interval_start, volume, aht FROM finite_slots
UNION ALL
SELECT queue_id, hours || 'h', time_bucket(to_hours(hours), interval_start), sum(volume)::BIGINT,
    sum(aht * volume) FILTER (volume > 0) / sum(volume) FILTER (volume > 0 AND aht IS NOT NULL)
FROM (SELECT *, unnest([1, 4, 8]) AS hours FROM finite_slots)
GROUP BY ALL
