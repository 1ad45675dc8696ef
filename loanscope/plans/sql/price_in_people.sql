-- with: assigned, applicant_scores
WITH decisions AS (
    SELECT id, modelo AS policy, limiar AS threshold, proba >= limiar AS refused
    FROM applicant_scores
    WHERE modelo IN ('tree', 'boosted')
    UNION ALL
    SELECT cliente_id, unnest(['approve_all', 'deny_all']), NULL, unnest([false, true]) FROM applicants
)
SELECT conjunto, policy, threshold, tp + fp + fn + tn AS n_rows, fp + tn AS n_payers, tp + fn AS n_defaulters,
    tp + fp AS n_refused, fn + tn AS n_approved, fp, tp, fn,
    100 * n_refused / n_rows AS refused_pct, 100 * n_approved / n_rows AS approved_pct,
    100 * fp / nullif(n_payers, 0) AS payers_refused_pct, 100 * tp / nullif(n_defaulters, 0) AS defaulters_refused_pct,
    100 * fn / nullif(n_approved, 0) AS book_default_pct, 5000 * fn AS principal_loss, 500 * fp AS margin_loss,
    principal_loss + margin_loss AS cost, cost / n_rows AS cost_per_client
FROM (SELECT conjunto, policy, threshold, {confusion} FROM decisions JOIN assigned ON id = cliente_id GROUP BY ALL)
