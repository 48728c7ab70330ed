-- Per student: credit hours of passed courses, hours still required, and the
-- difference from the registered hours.
WITH p AS (
    SELECT DISTINCT mat_id, cod_disciplina AS c FROM current_attempts
    WHERE situacao = 'APROVADO' AND cod_disciplina IS NOT NULL
), h AS (
    SELECT r.mat_id, r.cod_curso, r.carga_horaria_cursada AS reg,
           coalesce(sum(k.carga_horaria) FILTER (WHERE k.carater = 'O'), 0) AS o,
           coalesce(sum(k.carga_horaria) FILTER (WHERE k.carater = 'F'), 0) AS f,
           coalesce(sum(k.carga_horaria) FILTER (WHERE k.carater = 'E'), 0) AS e,
           coalesce(sum(k.carga_horaria), 0) AS total,
           count(*) FILTER (WHERE p.c IS NOT NULL AND k.cod_disciplina IS NULL) AS fora
    FROM current_register r LEFT JOIN p ON p.mat_id = r.mat_id LEFT JOIN course_catalog k ON k.cod_disciplina = p.c
    GROUP BY r.mat_id, r.cod_curso, r.carga_horaria_cursada
), g AS (
    SELECT cod_curso, CASE WHEN isnan(carga_horaria_total) THEN NULL ELSE carga_horaria_total END AS need FROM programmes
)
SELECT mat_id, h.cod_curso, o AS horas_obrigatorias, f AS horas_facultativas, e AS horas_eletivas, total AS horas_total,
       fora AS n_fora_do_catalogo, need AS horas_exigidas,
       CASE WHEN need IS NOT NULL THEN greatest(need - total, 0) END AS horas_restantes,
       CASE WHEN NOT isnan(reg) THEN total - reg END AS diferenca_registro
FROM h LEFT JOIN g ON g.cod_curso = h.cod_curso
