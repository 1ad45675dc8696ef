-- with: plotted_values
SELECT column_name, q1, q2, q3,
    least(q1, min(v) FILTER (v >= q1 - 1.5 * (q3 - q1))) AS whisker_low,
    greatest(q3, max(v) FILTER (v <= q3 + 1.5 * (q3 - q1))) AS whisker_high,
    count(*) FILTER (v < q1 - 1.5 * (q3 - q1)) AS n_below,
    count(*) FILTER (v > q3 + 1.5 * (q3 - q1)) AS n_above
FROM plotted_values
JOIN (
    SELECT column_name, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS q2, quantile_cont(v, 0.75) AS q3
    FROM plotted_values
    GROUP BY column_name
) USING (column_name)
GROUP BY column_name, q1, q2, q3
