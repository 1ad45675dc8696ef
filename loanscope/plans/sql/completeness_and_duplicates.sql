WITH copies AS (SELECT * EXCLUDE (cliente_id), count(*) AS size FROM applicants GROUP BY ALL)
SELECT count(*) AS n_rows, count(renda_mensal + dependentes) AS n_complete, n_rows - n_complete AS n_incomplete,
    100 * n_incomplete / nullif(n_rows, 0) AS incomplete_pct,
    n_rows - (SELECT count(*) FROM copies) AS n_duplicates,
    100 * (n_rows - (SELECT count(*) FROM copies)) / nullif(n_rows, 0) AS duplicates_pct,
    (SELECT coalesce(max(size), 0) FROM copies) AS largest_group
FROM applicants
