-- with: request_values
SELECT request_id, field_name,
    CASE WHEN v IS NULL AND is_required THEN 'missing' WHEN v < lowest THEN 'below' WHEN v > highest THEN 'above' END
        AS problem,
    v AS field_value
FROM request_values JOIN input_fields USING (field_name)
WHERE problem IS NOT NULL
