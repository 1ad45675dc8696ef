-- with: applicant_values
SELECT column_name, v::INTEGER AS delay_value, count(*) AS n_rows,
    100 * count(*) / (SELECT count(*) FROM applicants) AS share_pct, v >= 90 AS is_suspicious,
    count(*) OVER (PARTITION BY column_name) AS n_distinct
FROM applicant_values
WHERE column_name LIKE 'atrasos%'
GROUP BY column_name, v
QUALIFY v >= 90 OR row_number() OVER (PARTITION BY column_name ORDER BY v) <= 5
