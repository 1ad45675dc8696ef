-- with: prepared
SELECT *
FROM (SELECT cliente_id, conjunto, COLUMNS(* EXCLUDE (cliente_id, conjunto, inadimplente_2anos))::DOUBLE FROM prepared)
UNPIVOT INCLUDE NULLS (v FOR feature IN (COLUMNS(* EXCLUDE (cliente_id, conjunto))))
