SELECT inadimplente_2anos, n_rows, 100 * n_rows / sum(n_rows) OVER () AS share_pct,
    row_number() OVER (ORDER BY n_rows DESC, inadimplente_2anos) = 1 AS is_majority,
    sum(n_payers) OVER () / nullif(sum(n_rows - n_payers) OVER (), 0) AS payers_per_defaulter,
    100 * sum(n_payers) OVER () / sum(n_rows) OVER () AS baseline_accuracy_pct
FROM (
    SELECT inadimplente_2anos, count(*) AS n_rows, sum(1 - inadimplente_2anos) AS n_payers FROM applicants GROUP BY ALL
)
