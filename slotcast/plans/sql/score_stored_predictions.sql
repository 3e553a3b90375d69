-- uses: model_values
SELECT run_id, period, target, model, count(predicted - actual) AS pairs,
    avg(abs(predicted - actual)) AS mae, avg(predicted - actual) AS bias
FROM model_values
GROUP BY ALL
