SELECT system_code, scope, count(*) FILTER (carries) AS n_rows, 100 * n_rows / count(*) AS share_pct
FROM (
    SELECT system_code, COLUMNS('atrasos') = system_code,
        list_contains(delays, system_code) AS "any", list_distinct(delays) = [system_code] AS "all"
    FROM (SELECT *, list_value(*COLUMNS('atrasos')) AS delays, unnest([96, 98]) AS system_code FROM applicants)
)
UNPIVOT (carries FOR scope IN (COLUMNS(* EXCLUDE (system_code))))
GROUP BY system_code, scope
