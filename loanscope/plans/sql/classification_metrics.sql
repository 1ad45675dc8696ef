-- with: set_metrics
SELECT modelo, conjunto, n_rows, tp, fp, fn, tn, coalesce(tp / nullif(tp + fp, 0), 0) AS precision_rate,
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall, f1, (tp + tn) / n_rows AS accuracy, 10 * fn + fp AS cost_units
FROM set_metrics
