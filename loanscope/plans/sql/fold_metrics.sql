-- with: fold_figures
SELECT modelo, fold, n_rows, auc, coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1,
    (tp + tn) / n_rows AS accuracy, 10 * fn + fp AS cost_units
FROM fold_figures
