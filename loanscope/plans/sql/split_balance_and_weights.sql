-- with: assigned
SELECT *, 100 * n_rows / nullif(max(n_rows) OVER (), 0) AS share_pct,
    100 * n_defaulters / nullif(n_rows, 0) AS default_pct,
    if(conjunto = 'train', n_defaulters / nullif(n_rows, 0), NULL) AS prior,
    if(conjunto = 'train', floor(100 * (n_rows - n_defaulters) / nullif(n_defaulters, 0) + 0.5) / 100, NULL)
        AS positive_weight,
    if(conjunto = 'train', n_rows / nullif(2 * (n_rows - n_defaulters), 0), NULL) AS balanced_payer,
    if(conjunto = 'train', n_rows / nullif(2 * n_defaulters, 0), NULL) AS balanced_defaulter
FROM (
    SELECT name AS conjunto, count(cliente_id) AS n_rows, count(*) FILTER (inadimplente_2anos = 1) AS n_defaulters
    FROM (SELECT unnest(['train', 'holdout', 'all']) AS name)
    LEFT JOIN (SELECT *, unnest([conjunto, 'all']) AS name FROM assigned) USING (name)
    GROUP BY name
)
