WITH t AS (
    SELECT mat_id, cod_curso, max_n_periodos,
           CASE WHEN cod_curso IN ('PJM', 'CJM', 'EJM') THEN 10 WHEN cod_curso = 'SJM' THEN 8 END AS n_semestres_total_curso
    FROM student_register
)
SELECT *, CASE WHEN max_n_periodos > n_semestres_total_curso THEN 'passou_do_tempo'
               WHEN max_n_periodos <= n_semestres_total_curso THEN 'no_tempo' END AS flag_situacao
FROM t
