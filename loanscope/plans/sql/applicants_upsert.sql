-- with: parsed_lines
WITH winners AS (
    SELECT * EXCLUDE (line_id, file_name, status), line_id AS source_line_id
    FROM parsed_lines
    WHERE status = 'ok'
    QUALIFY row_number() OVER (PARTITION BY cliente_id ORDER BY line_id DESC) = 1
),
differing AS (SELECT * EXCLUDE (source_line_id) FROM winners EXCEPT SELECT * FROM applicants)
SELECT * EXCLUDE (source_line_id),
    CASE
        WHEN cliente_id NOT IN (SELECT cliente_id FROM applicants) THEN 'inserted'
        WHEN cliente_id IN (SELECT cliente_id FROM differing) THEN 'updated'
        ELSE 'unchanged'
    END AS merge_action,
    source_line_id
FROM winners
UNION ALL
SELECT *, 'unchanged', NULL FROM applicants ANTI JOIN winners USING (cliente_id)
