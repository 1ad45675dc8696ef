-- with: applicant_values, valid_requests, request_values
WITH everything AS (
    SELECT month_id, column_name, if(column_name = 'renda_mensal' AND v <= 0, NULL, v) AS v
    FROM (
        SELECT month_id, field_name AS column_name, v FROM valid_requests JOIN request_values USING (request_id)
        UNION ALL
        SELECT 'baseline', column_name, v FROM applicant_values
    )
),
deciles AS (SELECT column_name, {decile_cuts} AS cuts FROM everything WHERE month_id = 'baseline' GROUP BY column_name),
binned AS (
    SELECT month_id, column_name, if(v IS NULL, -1, len([cut FOR cut IN cuts IF cut < v])) AS bin, count(*) AS n
    FROM everything JOIN deciles USING (column_name)
    GROUP BY ALL
),
shares AS (
    SELECT *, greatest(coalesce(n, 0) / sum(n) OVER (PARTITION BY month_id, column_name), 1e-4) AS part
    FROM (SELECT *, unnest(range(-1, 10)) AS bin FROM (SELECT DISTINCT month_id, column_name FROM binned))
    LEFT JOIN binned USING (month_id, column_name, bin)
)
SELECT a.month_id, column_name, sum(a.n)::BIGINT AS n_requests, sum((a.part - e.part) * ln(a.part / e.part)) AS psi
FROM shares AS a JOIN shares AS e USING (column_name, bin)
WHERE a.month_id != 'baseline' AND e.month_id = 'baseline'
GROUP BY ALL
