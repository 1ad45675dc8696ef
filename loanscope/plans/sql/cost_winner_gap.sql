-- with: set_metrics
SELECT modelo, cost_units, (row_number() OVER by_cost)::INTEGER AS ranking, lead(modelo) OVER by_cost AS next_modelo,
    lead(cost_units) OVER by_cost - cost_units AS gap, 100 * gap / nullif(gap + cost_units, 0) AS gap_pct,
    100 * (1 - cost_units / nullif(10 * (tp + fn), 0)) AS savings_pct
FROM (SELECT *, 10 * fn + fp AS cost_units FROM set_metrics WHERE conjunto = 'holdout')
WINDOW by_cost AS (ORDER BY cost_units, modelo)
