-- with: valid_requests, request_scores
SELECT valid_requests.*, proba, limiar, decision, proba >= limiar AS refused
FROM valid_requests JOIN request_scores ON id = request_id
