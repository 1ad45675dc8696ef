SELECT modelo, familia, fold, count(*) AS n_rows, {confusion},
    (sum(mean_rank * inadimplente_2anos) - (tp + fn) * (tp + fn + 1) / 2) / nullif((tp + fn) * (fp + tn), 0) AS auc
FROM (
    SELECT *, proba >= 0.5 AS refused, (rank() OVER rising + count(*) OVER rising) / 2 AS mean_rank
    FROM (
        SELECT * EXCLUDE (fold), unnest([fold, -1]) AS fold
        FROM backtest_scores AS scores
        WHERE conjunto = 'train' AND proba IS NOT NULL AND scores.fold IS NOT NULL
    )
    WINDOW rising AS (PARTITION BY modelo, fold ORDER BY proba)
)
GROUP BY modelo, familia, fold
