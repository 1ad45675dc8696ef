-- with: unit_curve
SELECT modelo, k, threshold, fn, fp, 10 * fn + fp AS cost_units,
    row_number() OVER (PARTITION BY modelo ORDER BY 10 * fn + fp, k) = 1 AS is_best
FROM unit_curve
WHERE conjunto = 'train'
