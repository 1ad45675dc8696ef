-- with: decided, outcomes
WITH ranked AS (
    SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mean_rank
    FROM decided LEFT JOIN outcomes USING (request_id)
    WINDOW rising AS (PARTITION BY month_id, inadimplente_2anos IS NULL ORDER BY proba)
)
SELECT month_id, n_requests, tp + fp + fn + tn AS n_labelled,
    (rank_sum - (tp + fn) * (tp + fn + 1) / 2) / nullif((tp + fn) * (fp + tn), 0) AS auc, auc >= 0.85 AS meets_goal,
    brier, fn, fp, 5000 * fn + 500 * fp AS cost, 100 * (1 - cost / nullif(5000 * (tp + fn), 0)) AS savings_pct
FROM (
    SELECT month_id, count(*) AS n_requests, sum(mean_rank * inadimplente_2anos) AS rank_sum,
        avg((proba - inadimplente_2anos) ** 2) AS brier, {confusion}
    FROM ranked
    GROUP BY month_id
)
