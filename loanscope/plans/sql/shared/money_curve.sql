SELECT modelo, conjunto, k::INTEGER AS k, k / 100 AS threshold, {confusion}, 5000 * fn + 500 * fp AS cost
FROM (
    SELECT *, proba >= k / 100 AS refused
    FROM (SELECT *, unnest(range(1, 100)) AS k FROM backtest_scores WHERE proba IS NOT NULL)
)
GROUP BY modelo, conjunto, k
