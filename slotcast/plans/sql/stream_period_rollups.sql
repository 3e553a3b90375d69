-- uses: finite_slots
SELECT queue_id, hours || 'h' AS period, bucket AS interval_start, sum(volume)::BIGINT AS volume,
    sum(aht * volume) FILTER (volume > 0)
        / sum(volume) FILTER (volume > 0 AND aht IS NOT NULL) AS aht,
    count(*) AS slots
FROM (
    SELECT *, time_bucket(to_hours(hours), interval_start) AS bucket
    FROM (SELECT *, unnest([1, 4, 8]) AS hours FROM finite_slots)
)
GROUP BY queue_id, hours, bucket
