-- with: applicant_scores
SELECT id AS cliente_id, modelo, proba, (proba >= 0.5)::INTEGER AS predicted, decision FROM applicant_scores
