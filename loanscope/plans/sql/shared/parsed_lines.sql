WITH lines AS (
    SELECT line_id, file_name, [trim(part, ' ' || chr(13) || chr(65279)) FOR part IN split(line_text, ',')] AS fields
    FROM applicant_lines
),
headers AS (SELECT file_name, min(line_id) AS header_id, arg_min(fields, line_id) AS names FROM lines GROUP BY ALL),
cells AS (
    SELECT *, nullif(nullif(fields[list_position(names, name)], ''), 'NA') AS field
    FROM (
        SELECT *, unnest([
            'cliente_id', 'inadimplente_2anos', 'idade', 'renda_mensal', 'dependentes', 'uso_limite_rotativo',
            'razao_divida', 'linhas_credito_abertas', 'financiamentos_imobiliarios', 'atrasos_30_59_dias',
            'atrasos_60_89_dias', 'atrasos_90_mais_dias'
        ]) AS name
        FROM lines JOIN headers USING (file_name)
        WHERE line_id > header_id AND fields != ['']
    )
),
checked AS (
    SELECT *, CASE
        WHEN field IS NULL THEN name IN ('renda_mensal', 'dependentes')
        WHEN name IN ('renda_mensal', 'dependentes', 'uso_limite_rotativo', 'razao_divida')
            THEN regexp_full_match(field, '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                AND isfinite(try_cast(field AS DOUBLE))
        WHEN NOT regexp_full_match(field, '-?[0-9]+') THEN false
        WHEN name = 'cliente_id' THEN try_cast(field AS BIGINT) IS NOT NULL
        WHEN name = 'inadimplente_2anos' THEN try_cast(field AS INTEGER) IN (0, 1)
        ELSE try_cast(field AS INTEGER) IS NOT NULL
    END IS TRUE AS is_readable
    FROM cells
)
SELECT line_id, file_name,
    CASE
        WHEN NOT bool_and(list_contains(names, name)) THEN 'missing_column'
        WHEN bool_or(len(fields) != len(names)) THEN 'field_count'
        WHEN NOT bool_and(is_readable) THEN 'bad_value'
        ELSE 'ok'
    END AS status,
    if(status = 'ok', max(field) FILTER (name = 'cliente_id'), NULL)::BIGINT AS cliente_id,
    if(status = 'ok', max(field) FILTER (name = 'inadimplente_2anos'), NULL)::INTEGER AS inadimplente_2anos,
    if(status = 'ok', max(field) FILTER (name = 'idade'), NULL)::INTEGER AS idade,
    if(status = 'ok', max(field) FILTER (name = 'renda_mensal'), NULL)::DOUBLE AS renda_mensal,
    if(status = 'ok', max(field) FILTER (name = 'dependentes'), NULL)::DOUBLE AS dependentes,
    if(status = 'ok', max(field) FILTER (name = 'uso_limite_rotativo'), NULL)::DOUBLE AS uso_limite_rotativo,
    if(status = 'ok', max(field) FILTER (name = 'razao_divida'), NULL)::DOUBLE AS razao_divida,
    if(status = 'ok', max(field) FILTER (name = 'linhas_credito_abertas'), NULL)::INTEGER AS linhas_credito_abertas,
    if(status = 'ok', max(field) FILTER (name = 'financiamentos_imobiliarios'), NULL)::INTEGER
        AS financiamentos_imobiliarios,
    if(status = 'ok', max(field) FILTER (name = 'atrasos_30_59_dias'), NULL)::INTEGER AS atrasos_30_59_dias,
    if(status = 'ok', max(field) FILTER (name = 'atrasos_60_89_dias'), NULL)::INTEGER AS atrasos_60_89_dias,
    if(status = 'ok', max(field) FILTER (name = 'atrasos_90_mais_dias'), NULL)::INTEGER AS atrasos_90_mais_dias
FROM checked
GROUP BY line_id, file_name
