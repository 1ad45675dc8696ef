-- with: applicant_values
SELECT column_name, unit, count(v) AS n_values, count(*) - count(v) AS n_null, 100 * n_null / count(*) AS null_pct,
    count(DISTINCT v) AS n_distinct, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS minimum,
    quantile_cont(v, 0.01) AS p01, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50,
    quantile_cont(v, 0.75) AS p75, quantile_cont(v, 0.99) AS p99, max(v) AS maximum,
    maximum / nullif(p99, 0) AS max_over_p99
FROM applicant_values LEFT JOIN input_fields ON field_name = column_name
GROUP BY column_name, unit
