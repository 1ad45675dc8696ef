-- with: score_bins
SELECT month_id, sum(n_requests)::BIGINT AS n_requests, sum(psi_term) AS psi FROM score_bins GROUP BY month_id
