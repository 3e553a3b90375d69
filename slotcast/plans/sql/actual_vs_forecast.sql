-- uses: model_values
SELECT *, if(target = 'volume', 'calls', 'seconds') AS unit
FROM (
    SELECT run_id, period, interval_start, target, model AS series, predicted AS value
    FROM model_values
    UNION
    SELECT run_id, period, interval_start, target, 'actual', actual FROM model_values
)
