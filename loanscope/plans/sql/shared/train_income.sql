-- with: assigned
SELECT median(renda_mensal) AS median_income FROM assigned WHERE conjunto = 'train'
