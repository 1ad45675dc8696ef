-- with: decided
SELECT request_id, cliente_id, submitted_at, proba, decision FROM decided
