SELECT system_code, if(named = '', 'nenhuma (sadio)', named) AS legend, count(*) AS n_rows,
    100 * count(*) / (SELECT count(*) FROM applicants) AS share_pct,
    count(*) FILTER (inadimplente_2anos = 1) AS n_defaulters, 100 * avg(inadimplente_2anos) AS default_pct,
    (sum(if(named = '', 0, count(*))) OVER (PARTITION BY system_code))::BIGINT AS n_any
FROM (
    SELECT *, concat_ws(
        ', ',
        if(atrasos_30_59_dias = system_code, '30-59', NULL),
        if(atrasos_60_89_dias = system_code, '60-89', NULL),
        if(atrasos_90_mais_dias = system_code, '90+', NULL)
    ) AS named
    FROM (SELECT *, unnest([96, 98]) AS system_code FROM applicants)
)
GROUP BY system_code, named
