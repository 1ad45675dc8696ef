-- with: tree_nodes
WITH RECURSIVE cases AS (
    SELECT id, modelo, list_value(*COLUMNS(* EXCLUDE (id, modelo))) AS x
    FROM (
        SELECT cliente_id AS id, modelo, {features}
        FROM (
            SELECT *, renda_mensal AS stated_income,
                unnest((SELECT list(struct_pack(modelo, median_income := mediana_renda_mensal)) FROM risk_models),
                    recursive := true)
            FROM applicants
        ) AS raw
    )
),
{walk_trees}
