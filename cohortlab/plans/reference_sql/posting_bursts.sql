WITH p AS (
    SELECT DISTINCT ON (attempt_id, lancado_em) attempt_id, lancado_em, cod_departamento, mat_id FROM course_attempts
), marked AS (
    SELECT *, coalesce(lancado_em - lag(lancado_em) OVER w >= INTERVAL 24 HOURS, true) AS abre
    FROM p WINDOW w AS (PARTITION BY cod_departamento ORDER BY lancado_em, attempt_id)
), numbered AS (
    SELECT *, count(*) FILTER (WHERE abre) OVER (PARTITION BY cod_departamento ORDER BY lancado_em, attempt_id ROWS UNBOUNDED PRECEDING) AS k
    FROM marked
)
SELECT cod_departamento, min(lancado_em) AS inicio, max(lancado_em) AS fim, count(*) AS n_postagens, count(DISTINCT mat_id) AS n_alunos
FROM numbered GROUP BY cod_departamento, k
