-- with: fold_figures
WITH candidates AS (
    SELECT modelo, familia, count(auc)::INTEGER AS n_folds, avg(auc) AS auc_mean, stddev_pop(auc) AS auc_std,
        sum(10 * fn + fp)::BIGINT AS cost_sum,
        (row_number() OVER (PARTITION BY familia ORDER BY round(avg(auc), 5) DESC NULLS LAST, modelo))::INTEGER
            AS family_rank
    FROM fold_figures
    WHERE fold != -1
    GROUP BY modelo, familia
)
SELECT *, if(family_rank = 1, row_number() OVER standing, NULL)::INTEGER AS winner_rank
FROM candidates
WINDOW standing AS (PARTITION BY family_rank ORDER BY round(auc_mean, 5) DESC NULLS LAST, modelo)
