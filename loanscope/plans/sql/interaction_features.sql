-- with: prepared
SELECT cliente_id, conjunto,
    atrasos_30_59_dias + atrasos_60_89_dias + atrasos_90_mais_dias AS total_atrasos,
    greatest(atrasos_30_59_dias, atrasos_60_89_dias, atrasos_90_mais_dias) AS severidade_max,
    uso_limite_rotativo * total_atrasos AS uso_x_atrasos,
    sobra_caixa * idade AS sobra_x_idade
FROM prepared
