-- with: set_metrics
SELECT modelo, conjunto, tp + fn AS n_defaulters, fp + tn AS n_payers, auc, auc >= 0.85 AS meets_goal FROM set_metrics
