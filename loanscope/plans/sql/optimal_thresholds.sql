-- with: money_best, unit_best
SELECT modelo, 'money' AS basis, threshold, 5000::BIGINT AS cost_fn, 500::BIGINT AS cost_fp, fn, fp, cost
FROM money_best
UNION ALL
SELECT modelo, 'units', ((k + 5) // 10) / 1000, 10, 1, fn, fp, 10 * fn + fp FROM unit_best
