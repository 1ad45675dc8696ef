-- with: requests, problems
SELECT * FROM requests ANTI JOIN problems USING (request_id)
