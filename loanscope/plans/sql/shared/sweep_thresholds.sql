-- Given scores: sort the 9,801 thresholds in among them, each before equal scores, and count what lies on either side.
SELECT modelo, conjunto, k::INTEGER AS k, proba AS threshold,
    count(*) FILTER (inadimplente_2anos = 1) OVER rising AS fn,
    count(*) FILTER (inadimplente_2anos = 0) OVER whole - count(*) FILTER (inadimplente_2anos = 0) OVER rising AS fp,
    count(*) FILTER (inadimplente_2anos = 1) OVER whole AS n_defaulters
FROM (
    SELECT modelo, conjunto, proba, inadimplente_2anos FROM scores
    UNION ALL BY NAME
    SELECT *, k / 10000 AS proba
    FROM (SELECT *, unnest(range(100, 9901)) AS k FROM (SELECT DISTINCT modelo, conjunto FROM scores))
)
WINDOW whole AS (PARTITION BY modelo, conjunto), rising AS (PARTITION BY modelo, conjunto ORDER BY proba, k NULLS LAST)
QUALIFY k IS NOT NULL
