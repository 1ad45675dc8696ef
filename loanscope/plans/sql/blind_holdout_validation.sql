-- with: money_curve, money_best
SELECT modelo, threshold, tp, fp, fn, tn, cost, cost / (tp + fp + fn + tn) AS cost_per_client,
    100 * (fn + tn) / (tp + fp + fn + tn) AS approved_pct, 100 * fn / nullif(fn + tn, 0) AS book_default_pct,
    5000 * (tp + fn) AS approve_all_cost, approve_all_cost - cost AS savings,
    100 * savings / nullif(approve_all_cost, 0) AS savings_pct
FROM money_curve SEMI JOIN money_best USING (modelo, k)
WHERE conjunto = 'holdout'
