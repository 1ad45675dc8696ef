-- with: money_best
SELECT modelo, policy, threshold, fn, fp, 5000 * fn AS principal_loss, 500 * fp AS margin_loss,
    principal_loss + margin_loss AS cost, cost / (tp + fp + fn + tn) AS cost_per_client,
    100 * (fn + tn) / (tp + fp + fn + tn) AS approved_pct, 100 * fn / nullif(fn + tn, 0) AS book_default_pct,
    5000 * (tp + fn) - cost AS savings, 100 * savings / nullif(5000 * (tp + fn), 0) AS savings_pct
FROM (
    SELECT modelo, 'optimal' AS policy, threshold, tp, fp, fn, tn FROM money_best
    UNION ALL
    SELECT modelo, 'approve_all', NULL, 0, 0, tp + fn, fp + tn FROM money_best
    UNION ALL
    SELECT modelo, 'deny_all', NULL, tp + fn, fp + tn, 0, 0 FROM money_best
)
