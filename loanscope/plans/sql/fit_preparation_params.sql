-- with: assigned
SELECT left_out_fold, count(*) FILTER (fold != left_out_fold) AS n_rows,
    count(renda_mensal) FILTER (fold != left_out_fold) AS n_incomes,
    median(renda_mensal) FILTER (fold != left_out_fold) AS mediana_renda_mensal,
    20 AS top_cap_atrasos, 50000 AS top_cap_renda, [96, 98] AS codigos_sistema,
    ['atrasos_30_59_dias', 'atrasos_60_89_dias', 'atrasos_90_mais_dias'] AS colunas_atraso
FROM (SELECT *, unnest([-1, 0, 1, 2, 3, 4]) AS left_out_fold FROM assigned WHERE conjunto = 'train')
GROUP BY left_out_fold
