-- with: requests, request_scores
SELECT submitted_on, count(*) AS n_requests,
    count(*) FILTER (make_timestamp(epoch_us(received_at))::DATE > submitted_on) AS n_late,
    count(*) FILTER (id IS NULL) AS n_invalid,
    count(*) FILTER (proba >= limiar) AS n_refused,
    count(*) FILTER (proba < limiar) AS n_approved,
    count(*) FILTER (proba BETWEEN 0.5 AND 0.62) AS n_review,
    avg(proba) AS mean_proba
FROM requests LEFT JOIN request_scores ON id = request_id
GROUP BY submitted_on
