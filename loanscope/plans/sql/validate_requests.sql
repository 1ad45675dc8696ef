-- with: problems
SELECT * FROM problems
