-- with: decided
SELECT cliente_id, request_id, submitted_at, proba, decision, count(*) OVER (PARTITION BY cliente_id) AS n_requests
FROM decided
WHERE cliente_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY cliente_id ORDER BY submitted_at DESC, request_id DESC) = 1
