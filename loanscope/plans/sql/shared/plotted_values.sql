-- with: applicant_values
SELECT column_name, v
FROM applicant_values
WHERE column_name IN ('idade', 'uso_limite_rotativo', 'razao_divida') OR column_name LIKE 'atrasos%'
