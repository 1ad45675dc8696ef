SELECT modelo, conjunto, band, count(*) AS n_rows, avg(proba) AS mean_proba, avg(inadimplente_2anos) AS default_rate,
    avg((proba - inadimplente_2anos) ** 2) AS band_brier, any_value(brier) AS brier
FROM (
    SELECT *, len([k FOR k IN range(1, 10) IF proba >= k / 10])::INTEGER AS band,
        avg((proba - inadimplente_2anos) ** 2) OVER (PARTITION BY modelo, conjunto) AS brier
    FROM backtest_scores
    WHERE proba IS NOT NULL
)
GROUP BY modelo, conjunto, band
