-- with: decided
SELECT cliente_id, usuario, submitted_on, count(*) AS n_requests,
    arg_min(request_id, place) FILTER (refused) AS refused_request_id,
    arg_min(proba, place) FILTER (refused) AS refused_proba,
    arg_max(request_id, place) FILTER (NOT refused) AS approved_request_id,
    arg_max(proba, place) FILTER (NOT refused) AS approved_proba
FROM (SELECT *, row_number() OVER (ORDER BY submitted_at, request_id) AS place FROM decided)
WHERE cliente_id IS NOT NULL AND usuario IS NOT NULL
GROUP BY cliente_id, usuario, submitted_on
HAVING max(place) FILTER (NOT refused) > min(place) FILTER (refused)
