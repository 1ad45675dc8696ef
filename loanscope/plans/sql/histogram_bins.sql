-- with: plotted_values
WITH spans AS (
    SELECT column_name, min(v) - if(min(v) = max(v), 0.5, 0) AS lo, max(v) + if(min(v) = max(v), 0.5, 0) AS hi
    FROM plotted_values
    GROUP BY column_name
),
counts AS (
    SELECT column_name, least(39, floor((v - lo) * 40 / (hi - lo)))::INTEGER AS bin, count(*) AS n
    FROM plotted_values JOIN spans USING (column_name)
    GROUP BY ALL
)
SELECT column_name, bin, lo + bin * (hi - lo) / 40 AS lower_edge, lo + (bin + 1) * (hi - lo) / 40 AS upper_edge,
    coalesce(n, 0) AS n_rows
FROM (SELECT *, unnest(range(40))::INTEGER AS bin FROM spans) LEFT JOIN counts USING (column_name, bin)
