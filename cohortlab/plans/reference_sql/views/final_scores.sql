-- Per student of feature_terms: terms, last term, final and best scores.
WITH last AS (
    SELECT mat_id, max(o) AS n FROM feature_terms GROUP BY mat_id
)
SELECT l.mat_id, CAST(l.n AS INTEGER) AS n_periodos, t.periodo_que_cursou AS ultimo_periodo,
       t.coeficiente_acumulado AS coeficiente_final,
       (SELECT max(smax) FROM feature_terms b WHERE b.mat_id = l.mat_id) AS melhor_semestral
FROM last l JOIN feature_terms t ON t.mat_id = l.mat_id AND t.o = l.n
