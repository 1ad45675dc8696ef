-- with: score_bins
SELECT *, sum(psi_term) OVER (PARTITION BY month_id) AS psi FROM score_bins
