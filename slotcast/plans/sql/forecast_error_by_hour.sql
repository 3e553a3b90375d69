-- uses: calibration_pairs
SELECT period, target, model, (isodow(interval_start) - 1)::INT AS day_of_week,
    hour(interval_start)::INT AS hour, count(*) AS pairs, avg(actual) AS mean_actual,
    avg(abs(predicted - actual)) AS mae, avg(predicted - actual) AS bias
FROM calibration_pairs
GROUP BY ALL
