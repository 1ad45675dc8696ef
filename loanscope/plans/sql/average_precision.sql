-- with: set_metrics
SELECT modelo, conjunto, n_scores, (tp + fn) / n_rows AS default_rate, average_precision FROM set_metrics
