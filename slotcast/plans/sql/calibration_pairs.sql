-- uses: model_values
SELECT *,
    least(min(actual) OVER chart, min(predicted) OVER chart) AS axis_min,
    greatest(max(actual) OVER chart, max(predicted) OVER chart) AS axis_max
FROM model_values
WINDOW chart AS (PARTITION BY run_id, period, target, model)
QUALIFY actual IS NOT NULL AND predicted IS NOT NULL
