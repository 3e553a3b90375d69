-- uses: finite_slots
SELECT queue_id, (isodow(interval_start) - 1)::INT AS day_of_week,
    (hour(interval_start) * 60 + minute(interval_start))::INT AS minute_of_day,
    count(*) AS slots, avg(volume) AS mean_volume, median(volume::DOUBLE) AS median_volume,
    sum(aht * volume) FILTER (volume > 0)
        / sum(volume) FILTER (volume > 0 AND aht IS NOT NULL) AS aht
FROM finite_slots
GROUP BY ALL
