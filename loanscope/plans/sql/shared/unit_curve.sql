WITH scores AS (SELECT * FROM backtest_scores WHERE proba IS NOT NULL)
{sweep_thresholds}
