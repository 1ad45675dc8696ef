-- with: applicant_values
WITH train AS (
    SELECT * FROM applicant_values
    WHERE conjunto = 'train' AND column_name IN ('uso_limite_rotativo', 'razao_divida', 'renda_mensal', 'idade')
),
deciles AS (SELECT column_name, {decile_cuts} AS cuts FROM train GROUP BY column_name),
bins AS (
    SELECT column_name, if(v IS NULL, -1, len([cut FOR cut IN cuts IF cut < v]))::INTEGER AS bin,
        min(v) AS lowest, max(v) AS highest,
        count(*) FILTER (defaulted = 0) AS n_payers, count(*) FILTER (defaulted = 1) AS n_defaulters
    FROM train JOIN deciles USING (column_name)
    GROUP BY ALL
)
SELECT * EXCLUDE (g, b), ln(g / b) AS woe,
    coalesce(sum((g - b) * ln(g / b)) OVER (PARTITION BY column_name), 0) AS information_value
FROM (
    SELECT *, nullif(n_payers, 0) / sum(n_payers) OVER (PARTITION BY column_name) AS g,
        nullif(n_defaulters, 0) / sum(n_defaulters) OVER (PARTITION BY column_name) AS b
    FROM bins
)
