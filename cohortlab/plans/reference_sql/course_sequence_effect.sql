-- Per course and prerequisite: results of attempts after passing the prerequisite in
-- an earlier term, and without.
WITH r AS (
    SELECT a.c, p.q, a.ok, a.bad,
           EXISTS (SELECT 1 FROM course_terms b WHERE b.mat_id = a.mat_id AND b.c = p.q AND b.ok AND b.t < a.t) AS ready
    FROM course_terms a
    JOIN (SELECT DISTINCT cod_disciplina AS d, cod_requisito AS q FROM course_prerequisites) p ON p.d = a.c
)
SELECT c AS cod_disciplina, q AS cod_requisito, ready AS requisito_aprovado, count(*) AS n_tentativas,
       count(*) FILTER (WHERE ok) AS n_aprovados, count(*) FILTER (WHERE bad) AS n_reprovados,
       CAST(count(*) FILTER (WHERE ok) AS DOUBLE) / NULLIF(count(*) FILTER (WHERE ok OR bad), 0) AS taxa_aprovacao
FROM r GROUP BY c, q, ready
