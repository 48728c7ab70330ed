WITH p AS (SELECT DISTINCT ON (attempt_id, lancado_em) * FROM course_attempts WHERE cod_disciplina IS NOT NULL),
problems AS (
    SELECT p.cod_disciplina, p.mat_id, 'disciplina_desconhecida' AS problema FROM p
    WHERE p.cod_disciplina NOT IN (SELECT cod_disciplina FROM course_catalog)
    UNION ALL
    SELECT p.cod_disciplina, p.mat_id, 'departamento_diverge' FROM p JOIN course_catalog c USING (cod_disciplina)
    WHERE p.cod_departamento IS NOT NULL AND p.cod_departamento <> c.cod_departamento
    UNION ALL
    SELECT p.cod_disciplina, p.mat_id, 'carater_diverge' FROM p JOIN course_catalog c USING (cod_disciplina)
    WHERE p.carater IS NOT NULL AND p.carater <> c.carater
)
SELECT cod_disciplina, problema, count(*) AS n_postagens, count(DISTINCT mat_id) AS n_alunos FROM problems GROUP BY ALL
