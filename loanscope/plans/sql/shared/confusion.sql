-- Aggregates over the label and whether a row is refused.
count(*) FILTER (refused AND inadimplente_2anos = 1) AS tp,
count(*) FILTER (refused AND inadimplente_2anos = 0) AS fp,
count(*) FILTER (NOT refused AND inadimplente_2anos = 1) AS fn,
count(*) FILTER (NOT refused AND inadimplente_2anos = 0) AS tn
