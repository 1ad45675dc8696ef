-- with: applicant_values
SELECT column_name, bucket, bucket_order, count(*) AS n_rows, count(*) FILTER (defaulted = 1) AS n_defaulters,
    100 * n_defaulters / n_rows AS default_pct, overall_pct, default_pct / nullif(overall_pct, 0) AS lift
FROM (
    SELECT *, 100 * avg(defaulted) OVER () AS overall_pct,
        CASE WHEN v IN (96, 98) THEN 'Cód. sistema (96/98)' WHEN v > 4 THEN '5+' ELSE v::INTEGER::VARCHAR END AS bucket,
        CASE WHEN v IN (96, 98) THEN 6 WHEN v > 4 THEN 5 WHEN v < 0 THEN 999 ELSE v::INTEGER END AS bucket_order
    FROM applicant_values
    WHERE column_name LIKE 'atrasos%'
)
GROUP BY column_name, bucket, bucket_order, overall_pct
