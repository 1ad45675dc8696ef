-- with: requests, request_scores
SELECT request_id, cliente_id, id IS NOT NULL AS is_valid, proba, decision
FROM requests LEFT JOIN request_scores ON id = request_id
