-- with: applicant_values
WITH ranked AS (
    SELECT column_name,
        (rank() OVER by_delay + count(*) OVER by_delay) / 2 AS delay_rank,
        (rank() OVER by_label + count(*) OVER by_label) / 2 AS label_rank
    FROM applicant_values
    WHERE column_name LIKE 'atrasos%'
        AND cliente_id IN (SELECT cliente_id FROM applicants WHERE COLUMNS('atrasos') < 90)
    WINDOW by_delay AS (PARTITION BY column_name ORDER BY v), by_label AS (PARTITION BY column_name ORDER BY defaulted)
)
SELECT *,
    CASE
        WHEN abs(rho) < 0.1 THEN 'desprezível' WHEN abs(rho) < 0.2 THEN 'fraca'
        WHEN abs(rho) < 0.4 THEN 'moderada' WHEN rho IS NOT NULL THEN 'forte'
    END AS strength,
    (row_number() OVER (ORDER BY rho DESC NULLS LAST, column_name))::INTEGER AS ranking
FROM (
    SELECT column_name, count(*) AS n_rows, nullif(corr(delay_rank, label_rank), 'NaN') AS rho FROM ranked GROUP BY ALL
)
