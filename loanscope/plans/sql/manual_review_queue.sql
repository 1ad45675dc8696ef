-- with: decided
SELECT request_id, cliente_id, usuario, submitted_at, proba, decision, proba - limiar AS distance,
    abs(distance) <= 0.02 AS is_near_threshold
FROM decided
WHERE proba BETWEEN 0.5 AND 0.62
