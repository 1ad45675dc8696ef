-- with: money_curve
SELECT * FROM money_curve
WHERE conjunto = 'train'
QUALIFY row_number() OVER (PARTITION BY modelo ORDER BY cost, k) = 1
