-- with: assigned
SELECT cliente_id, inadimplente_2anos, conjunto, fold FROM assigned
