-- with: unit_curve
SELECT * FROM unit_curve
WHERE conjunto = 'train'
QUALIFY row_number() OVER (PARTITION BY modelo ORDER BY 10 * fn + fp, k) = 1
