-- with: requests, train_income, prepared_values
WITH fills AS (SELECT feature, median(v) AS fill FROM prepared_values WHERE conjunto = 'train' GROUP BY feature),
request_features AS (
    SELECT request_id, {features}
    FROM (SELECT *, (FROM train_income) AS median_income FROM requests) AS raw
),
filled AS (
    SELECT request_id, feature, coalesce(unfilled, fill) AS v, unfilled IS NULL AND fill IS NOT NULL AS was_filled
    FROM (SELECT request_id, COLUMNS(* EXCLUDE (request_id))::DOUBLE FROM request_features)
    UNPIVOT INCLUDE NULLS (unfilled FOR feature IN (COLUMNS(* EXCLUDE (request_id))))
    LEFT JOIN fills USING (feature)
)
SELECT request_id, {features_side_by_side}, (count(*) FILTER (was_filled))::INTEGER AS n_imputed
FROM filled
GROUP BY request_id
