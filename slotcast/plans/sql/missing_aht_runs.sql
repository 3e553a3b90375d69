-- uses: gap_fill_history
SELECT queue_id, min(interval_start) AS first_start, max(interval_start) AS last_start,
    count(*) AS slots, count(*) FILTER (filled) AS filled_slots,
    count(*) FILTER (volume > 0) AS slots_with_calls
FROM (
    SELECT *, count(aht) OVER (PARTITION BY queue_id ORDER BY interval_start) AS known_so_far
    FROM gap_fill_history
)
WHERE aht IS NULL
GROUP BY queue_id, known_so_far
