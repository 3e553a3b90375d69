-- uses: finite_predictions
SELECT run_id, period, interval_start, 'volume' AS target,
    unnest(['naive', 'seasonal', 'gbt']) AS model, volume_true AS actual,
    unnest([volume_pred_naive, volume_pred_seasonal, volume_pred_gbt]) AS predicted
FROM finite_predictions
UNION ALL
SELECT run_id, period, interval_start, 'AHT', unnest(['naive', 'seasonal', 'gbt']), aht_true,
    unnest([aht_pred_naive, aht_pred_seasonal, aht_pred_gbt])
FROM finite_predictions
