SELECT DISTINCT queue_id, period, interval_start, run_id,
    if(isnan(volume_true), NULL, volume_true) AS volume_true,
    if(isnan(volume_pred_gbt), NULL, volume_pred_gbt) AS volume_pred_gbt,
    if(isnan(volume_pred_naive), NULL, volume_pred_naive) AS volume_pred_naive,
    if(isnan(volume_pred_seasonal), NULL, volume_pred_seasonal) AS volume_pred_seasonal,
    if(isnan(aht_true), NULL, aht_true) AS aht_true,
    if(isnan(aht_pred_gbt), NULL, aht_pred_gbt) AS aht_pred_gbt,
    if(isnan(aht_pred_naive), NULL, aht_pred_naive) AS aht_pred_naive,
    if(isnan(aht_pred_seasonal), NULL, aht_pred_seasonal) AS aht_pred_seasonal
FROM run_predictions
JOIN backtest_runs USING (run_id)
QUALIFY rank() OVER (PARTITION BY queue_id, period ORDER BY started_at DESC, run_id DESC) = 1
