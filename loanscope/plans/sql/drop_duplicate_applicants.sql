SELECT min(cliente_id) AS cliente_id, * EXCLUDE (cliente_id), count(*) AS n_copies
FROM applicants
GROUP BY ALL
