SELECT queue_id, period, line_id, run_id, n_estimators, max_depth, min_child_weight, objective,
    if(isnan(learning_rate), NULL, learning_rate) AS learning_rate,
    if(isnan(subsample), NULL, subsample) AS subsample,
    if(isnan(colsample_bytree), NULL, colsample_bytree) AS colsample_bytree,
    if(isnan(reg_lambda), NULL, reg_lambda) AS reg_lambda,
    if(isnan(reg_alpha), NULL, reg_alpha) AS reg_alpha
FROM run_params
JOIN backtest_runs USING (run_id)
WHERE target = 'volume'
QUALIFY line_id = max(line_id) OVER (PARTITION BY queue_id, period)
