-- with: money_curve
SELECT modelo, k, threshold, tp, fp, fn, tn, 5000 * fn AS principal_loss, 500 * fp AS margin_loss, cost,
    cost / (tp + fp + fn + tn) AS cost_per_client, (fn + tn) / (tp + fp + fn + tn) AS approval_rate,
    100 * fn / nullif(fn + tn, 0) AS book_default_pct
FROM money_curve
WHERE conjunto = 'train'
