SELECT request_id, reported_at, inadimplente_2anos,
    count(DISTINCT inadimplente_2anos) OVER (PARTITION BY request_id) = 2 AS was_corrected
FROM loan_outcomes
WHERE inadimplente_2anos IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY reported_at DESC, inadimplente_2anos DESC) = 1
