-- Given cases of id, modelo and the list x of features: walk every tree from root to leaf, and apply the model's link.
walk AS (
    SELECT id, modelo, tree_id, 0 AS node FROM cases JOIN model_trees USING (modelo)
    UNION ALL
    SELECT id, modelo, tree_id, if(x[feature_order] < cut, yes_node, no_node)
    FROM walk JOIN tree_nodes USING (modelo, tree_id, node) JOIN cases USING (id, modelo)
    WHERE feature IS NOT NULL
)
SELECT id, modelo, limiar,
    if(link = 'logit', 1 / (1 + exp(-(base_margin + sum(leaf_value)))), avg(leaf_value)) AS proba,
    if(proba >= limiar, 'RECUSAR', 'APROVAR') AS decision
FROM walk JOIN tree_nodes USING (modelo, tree_id, node) JOIN risk_models USING (modelo)
WHERE feature IS NULL
GROUP BY id, modelo, limiar, link, base_margin
