-- uses: aligned_lags AS lags, baseline_backtest
SELECT * FROM baseline_backtest
