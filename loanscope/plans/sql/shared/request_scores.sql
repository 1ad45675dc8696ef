-- with: valid_requests, tree_nodes
WITH RECURSIVE cases AS (
    SELECT id, 'boosted' AS modelo, list_value(*COLUMNS(* EXCLUDE (id))) AS x
    FROM (
        SELECT request_id AS id, {features}
        FROM (
            SELECT *, (SELECT mediana_renda_mensal FROM risk_models WHERE modelo = 'boosted') AS median_income
            FROM valid_requests
        ) AS raw
    )
),
{walk_trees}
