-- AUC by the rank-sum formula; average precision as the mean precision at the defaulters.
SELECT modelo, conjunto, count(*) AS n_rows, count(DISTINCT proba) AS n_scores, {confusion},
    (sum(mean_rank * inadimplente_2anos) - (tp + fn) * (tp + fn + 1) / 2) / nullif((tp + fn) * (fp + tn), 0) AS auc,
    coalesce(avg(precision_here) FILTER (inadimplente_2anos = 1), 0) AS average_precision,
    avg((proba - inadimplente_2anos) ** 2) AS brier,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
FROM (
    SELECT *, proba >= 0.5 AS refused,
        (rank() OVER rising + count(*) OVER rising) / 2 AS mean_rank,
        avg(inadimplente_2anos) OVER (PARTITION BY modelo, conjunto ORDER BY proba DESC) AS precision_here
    FROM backtest_scores
    WHERE proba IS NOT NULL
    WINDOW rising AS (PARTITION BY modelo, conjunto ORDER BY proba)
)
GROUP BY modelo, conjunto
