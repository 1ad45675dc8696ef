SELECT segment,
    count(*) FILTER (inside) AS n_segment,
    count(*) FILTER (inside AND inadimplente_2anos = 1) AS defaults_segment,
    100 * defaults_segment / nullif(n_segment, 0) AS rate_segment_pct,
    count(*) FILTER (NOT inside) AS n_rest,
    count(*) FILTER (NOT inside AND inadimplente_2anos = 1) AS defaults_rest,
    100 * defaults_rest / nullif(n_rest, 0) AS rate_rest_pct,
    rate_segment_pct - rate_rest_pct AS gap_pp,
    rate_segment_pct / nullif(rate_rest_pct, 0) AS rate_ratio
FROM (
    SELECT 'income_missing' AS segment, renda_mensal IS NULL AS inside, inadimplente_2anos FROM applicants
    UNION ALL
    SELECT 'code_98', 98 IN (atrasos_30_59_dias, atrasos_60_89_dias, atrasos_90_mais_dias), inadimplente_2anos
    FROM applicants
)
GROUP BY segment
