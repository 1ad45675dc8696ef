SELECT
    CASE
        WHEN idade < 18 THEN 'under 18' WHEN idade <= 25 THEN '18-25' WHEN idade <= 40 THEN '26-40'
        WHEN idade <= 60 THEN '41-60' ELSE '60+'
    END AS age_band,
    count(*) AS n_rows, count(*) FILTER (inadimplente_2anos = 1) AS n_defaulters,
    100 * avg(inadimplente_2anos) AS default_pct,
    avg(inadimplente_2anos) / (SELECT nullif(avg(inadimplente_2anos), 0) FROM applicants) AS lift
FROM applicants
GROUP BY age_band
