-- with: requests, request_values
SELECT request_id, field_name, cliente_id, usuario, lag(request_id) OVER submissions AS previous_request_id,
    (epoch_us(submitted_at) - epoch_us(lag(submitted_at) OVER submissions)) // 1000000 AS seconds_since,
    lag(v) OVER submissions AS old_value, v AS new_value
FROM requests JOIN request_values USING (request_id)
WHERE cliente_id IS NOT NULL
WINDOW submissions AS (PARTITION BY cliente_id, field_name ORDER BY submitted_at, request_id)
QUALIFY previous_request_id IS NOT NULL AND old_value IS DISTINCT FROM new_value
