-- with: applicant_values
SELECT column_name, count(*) - count(v) AS n_null, 100 * n_null / count(*) AS null_pct
FROM applicant_values
GROUP BY column_name
HAVING n_null > 0
