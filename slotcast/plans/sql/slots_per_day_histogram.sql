-- uses: slots_per_day
SELECT queue_id, slots, count(*) AS days, min(day) AS first_day, max(day) AS last_day
FROM slots_per_day
GROUP BY ALL
