-- Every applicant with set and fold.
SELECT * EXCLUDE (place, n_holdout),
    if(place <= n_holdout, 'holdout', 'train') AS conjunto,
    if(place <= n_holdout, NULL, (place - n_holdout - 1) % 5)::INTEGER AS fold
FROM (
    SELECT *,
        row_number() OVER (PARTITION BY inadimplente_2anos ORDER BY md5('42:' || cliente_id), cliente_id) AS place,
        floor(count(*) OVER (PARTITION BY inadimplente_2anos) / 4 + 0.5)::BIGINT AS n_holdout
    FROM applicants
)
