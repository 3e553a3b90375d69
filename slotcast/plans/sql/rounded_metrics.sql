SELECT * REPLACE (
    if(isfinite(naive_mae), printf('%.2f', naive_mae)::DOUBLE, NULL) AS naive_mae,
    if(isfinite(seasonal_mae), printf('%.2f', seasonal_mae)::DOUBLE, NULL) AS seasonal_mae,
    if(isfinite(gbt_mae), printf('%.2f', gbt_mae)::DOUBLE, NULL) AS gbt_mae
)
FROM run_metrics
