-- uses: baseline_rows
SELECT queue_id, period, interval_start, target, actual, seasonal AS forecast, half_width,
    seasonal - half_width AS lower_bound, seasonal + half_width AS upper_bound
FROM baseline_rows
LEFT JOIN (
    SELECT queue_id, period, target,
        list_sort(list(abs(actual - seasonal)))[(9 * count(*) + 9) // 10] AS half_width
    FROM baseline_rows
    WHERE split = 'validation'
    GROUP BY ALL
) USING (queue_id, period, target)
WHERE split = 'test'
