-- with: decided, outcomes
WITH deciles AS (
    SELECT month_id, {decile_cuts} AS cuts FROM (SELECT month_id, stated_income AS v FROM decided) GROUP BY month_id
),
people AS (
    SELECT month_id, refused, inadimplente_2anos,
        CASE WHEN idade <= 25 THEN '18-25' WHEN idade <= 40 THEN '26-40' WHEN idade <= 60 THEN '41-60' ELSE '60+' END
            AS age,
        coalesce(nullif(upper(trim(uf, ' ')), ''), 'unknown') AS uf,
        if(stated_income IS NULL, 'unknown', (1 + len([cut FOR cut IN cuts IF cut < stated_income]))::VARCHAR) AS income
    FROM decided JOIN deciles USING (month_id) LEFT JOIN outcomes USING (request_id)
)
SELECT month_id, dimension, segment, n_requests, n_refused, 100 * n_refused / n_requests AS refused_pct,
    fp + tn AS n_payers, tp + fn AS n_defaulters,
    100 * fp / nullif(n_payers, 0) AS payers_refused_pct, 100 * tp / nullif(n_defaulters, 0) AS defaulters_refused_pct
FROM (
    SELECT month_id, dimension, segment, count(*) AS n_requests, count(*) FILTER (refused) AS n_refused, {confusion}
    FROM people UNPIVOT (segment FOR dimension IN (age, uf, income))
    GROUP BY ALL
)
