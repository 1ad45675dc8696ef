-- One row per distinct request and raw input.
SELECT *
FROM (
    SELECT DISTINCT request_id,
        COLUMNS(* EXCLUDE (request_id, cliente_id, submitted_at, received_at, usuario, uf, observacao))::DOUBLE
    FROM credit_requests
)
UNPIVOT INCLUDE NULLS (v FOR field_name IN (COLUMNS(* EXCLUDE (request_id))))
