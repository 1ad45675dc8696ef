-- with: assigned, train_income
SELECT cliente_id, conjunto, inadimplente_2anos, {features}
FROM (SELECT *, renda_mensal AS stated_income, (FROM train_income) AS median_income FROM assigned) AS raw
