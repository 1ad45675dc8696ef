-- with: assigned
-- One row per applicant and column, the label included.
SELECT *
FROM (
    SELECT cliente_id, conjunto, inadimplente_2anos AS defaulted,
        COLUMNS(* EXCLUDE (cliente_id, conjunto, fold))::DOUBLE
    FROM assigned
)
UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(* EXCLUDE (cliente_id, conjunto, defaulted))))
