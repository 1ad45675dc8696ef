-- with: prepared_values, feature_order
SELECT feature, feature_order, count(*) - count(v) AS n_null, min(v) AS minimum, max(v) AS maximum, avg(v) AS mean,
    sum(v) AS total, median(v) AS p50
FROM prepared_values JOIN feature_order USING (feature)
WHERE conjunto = 'train'
GROUP BY feature, feature_order
