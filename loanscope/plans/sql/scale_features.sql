-- with: prepared_values
WITH train AS (SELECT * FROM prepared_values WHERE conjunto = 'train'),
scalers AS (
    SELECT feature, 'standard' AS scaler, avg(v) AS centre, stddev_pop(v) AS spread FROM train GROUP BY feature
    UNION ALL
    SELECT feature, 'robust', median(v), quantile_cont(v, 0.75) - quantile_cont(v, 0.25) FROM train GROUP BY feature
)
SELECT cliente_id, scaler, conjunto, {features_side_by_side}
FROM (
    SELECT * REPLACE ((v - centre) / if(spread = 0, 1, spread) AS v) FROM prepared_values JOIN scalers USING (feature)
)
GROUP BY cliente_id, scaler, conjunto
