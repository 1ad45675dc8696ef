-- with: set_metrics
SELECT modelo, n_rows, auc, average_precision, brier, f1, train_auc, train_auc - auc AS auc_gap,
    auc >= 0.85 AS meets_goal, (row_number() OVER (ORDER BY auc DESC NULLS LAST, modelo))::INTEGER AS ranking
FROM set_metrics
LEFT JOIN (SELECT modelo, auc AS train_auc FROM set_metrics WHERE conjunto = 'train') USING (modelo)
WHERE conjunto = 'holdout'
