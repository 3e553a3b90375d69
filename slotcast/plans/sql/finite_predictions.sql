SELECT DISTINCT run_id, period, interval_start,
    if(isfinite(volume_true), volume_true, NULL) AS volume_true,
    if(isfinite(volume_pred_gbt), volume_pred_gbt, NULL) AS volume_pred_gbt,
    if(isfinite(volume_pred_naive), volume_pred_naive, NULL) AS volume_pred_naive,
    if(isfinite(volume_pred_seasonal), volume_pred_seasonal, NULL) AS volume_pred_seasonal,
    if(isfinite(aht_true), aht_true, NULL) AS aht_true,
    if(isfinite(aht_pred_gbt), aht_pred_gbt, NULL) AS aht_pred_gbt,
    if(isfinite(aht_pred_naive), aht_pred_naive, NULL) AS aht_pred_naive,
    if(isfinite(aht_pred_seasonal), aht_pred_seasonal, NULL) AS aht_pred_seasonal
FROM run_predictions
