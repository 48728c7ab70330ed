-- Per required course: dependent courses, students who never passed it, and the
-- dependent courses these students have not passed.
WITH RECURSIVE chain AS (
    SELECT DISTINCT cod_requisito AS r, cod_disciplina AS d FROM course_prerequisites
    UNION
    SELECT c.r, p.cod_disciplina FROM chain c JOIN course_prerequisites p ON p.cod_requisito = c.d
), dep AS (
    SELECT r, d FROM chain WHERE r <> d
), tried AS (
    SELECT mat_id, cod_disciplina AS c, coalesce(bool_or(situacao = 'APROVADO'), false) AS ok
    FROM current_attempts WHERE cod_disciplina IS NOT NULL GROUP BY mat_id, cod_disciplina
), pend AS (
    SELECT mat_id, c AS r FROM tried WHERE NOT ok
), blocked AS (
    SELECT p.r, count(*) AS n FROM pend p JOIN dep ON dep.r = p.r
    LEFT JOIN tried t ON t.mat_id = p.mat_id AND t.c = dep.d AND t.ok
    WHERE t.mat_id IS NULL GROUP BY p.r
), direct AS (
    SELECT cod_requisito AS r, count(DISTINCT cod_disciplina) FILTER (WHERE cod_disciplina <> cod_requisito) AS n
    FROM course_prerequisites GROUP BY cod_requisito
)
SELECT q.r AS cod_requisito, q.n AS n_diretas, coalesce(d.n, 0) AS n_dependentes,
       coalesce(s.n, 0) AS n_alunos_pendentes, coalesce(b.n, 0) AS n_bloqueios
FROM direct q
LEFT JOIN (SELECT r, count(*) AS n FROM dep GROUP BY r) d ON d.r = q.r
LEFT JOIN (SELECT r, count(*) AS n FROM pend GROUP BY r) s ON s.r = q.r
LEFT JOIN blocked b ON b.r = q.r
