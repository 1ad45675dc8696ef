-- with: unit_curve, unit_best
SELECT modelo, choice, threshold, fn, fp, 10 * fn + fp AS cost,
    100 * (1 - cost / nullif(10 * n_defaulters, 0)) AS savings_pct
FROM (
    SELECT *, 'half' AS choice FROM unit_curve WHERE k = 5000
    UNION ALL
    SELECT *, 'tuned' FROM unit_curve SEMI JOIN unit_best USING (modelo, k)
)
WHERE conjunto = 'holdout'
