-- with: applicant_scores, decided
WITH baseline AS (SELECT proba AS v FROM applicant_scores WHERE modelo = 'boosted'),
deciles AS (SELECT {decile_cuts} AS cuts FROM baseline),
binned AS (
    SELECT month_id, len([cut FOR cut IN cuts IF cut < v]) AS bin, count(*) AS n
    FROM (
        SELECT *, (FROM deciles) AS cuts
        FROM (SELECT month_id, proba AS v FROM decided UNION ALL SELECT 'baseline', v FROM baseline)
    )
    GROUP BY ALL
),
shares AS (
    SELECT month_id, bin, coalesce(n, 0) AS n, coalesce(n, 0) / sum(n) OVER (PARTITION BY month_id) AS part
    FROM (SELECT month_id, unnest(range(10)) AS bin FROM (SELECT DISTINCT month_id FROM binned))
    LEFT JOIN binned USING (month_id, bin)
)
SELECT a.month_id, bin::INTEGER AS bin, a.n AS n_requests, a.part AS actual_share, e.part AS expected_share,
    (greatest(a.part, 1e-4) - greatest(e.part, 1e-4)) * ln(greatest(a.part, 1e-4) / greatest(e.part, 1e-4)) AS psi_term
FROM shares AS a JOIN shares AS e USING (bin)
WHERE a.month_id != 'baseline' AND e.month_id = 'baseline'
