-- with: decided, outcomes
SELECT request_id, decision, inadimplente_2anos,
    if(refused = (inadimplente_2anos = 1), 't', 'f') || if(refused, 'p', 'n') AS result_type,
    (CASE result_type WHEN 'fn' THEN 5000 WHEN 'fp' THEN 500 ELSE 0 END)::BIGINT AS cost
FROM decided JOIN outcomes USING (request_id)
