-- with: assigned, applicant_scores
WITH scores AS (SELECT * FROM applicant_scores JOIN assigned ON id = cliente_id),
curve AS ({sweep_thresholds}),
best AS (SELECT modelo, arg_min(k, (10 * fn + fp, k)) AS k FROM curve WHERE conjunto = 'train' GROUP BY modelo),
holdout AS (SELECT * FROM curve WHERE conjunto = 'holdout'),
classes AS (
    SELECT count(*) FILTER (inadimplente_2anos = 1) AS bad, count(*) FILTER (inadimplente_2anos = 0) AS good
    FROM assigned
    WHERE conjunto = 'holdout'
),
policies (policy, fn_half, fp_half, tuned_threshold, fn_tuned, fp_tuned, n_defaulters) AS (
    SELECT modelo, half.fn, half.fp, tuned.threshold, tuned.fn, tuned.fp, tuned.n_defaulters
    FROM best JOIN holdout AS tuned USING (modelo, k) JOIN holdout AS half USING (modelo)
    WHERE half.k = 5000
    UNION ALL
    SELECT 'approve_all', bad, 0, NULL, bad, 0, bad FROM classes
    UNION ALL
    SELECT 'deny_all', 0, good, NULL, 0, good, bad FROM classes
)
SELECT policy, fn_half, fp_half, 10 * fn_half + fp_half AS cost_half,
    100 * (1 - cost_half / nullif(10 * n_defaulters, 0)) AS savings_half_pct,
    (row_number() OVER (ORDER BY cost_half, policy))::INTEGER AS rank_half,
    tuned_threshold, fn_tuned, fp_tuned, 10 * fn_tuned + fp_tuned AS cost_tuned,
    100 * (1 - cost_tuned / nullif(10 * n_defaulters, 0)) AS savings_tuned_pct,
    (row_number() OVER (ORDER BY cost_tuned, policy))::INTEGER AS rank_tuned
FROM policies
