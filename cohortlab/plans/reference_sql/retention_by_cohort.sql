WITH cohorts AS (
    SELECT cod_curso, periodo_que_entrou, count(*) AS n_coorte, max(n_periodos) AS longest
    FROM student_features GROUP BY ALL
), ks AS (
    SELECT c.*, k.k FROM cohorts c, LATERAL (SELECT unnest(range(1, c.longest + 1)) AS k) k WHERE c.longest >= 1
)
SELECT ks.cod_curso, ks.periodo_que_entrou, CAST(ks.k AS INTEGER) AS k, ks.n_coorte,
       (SELECT count(*) FROM student_features s WHERE s.cod_curso = ks.cod_curso
            AND s.periodo_que_entrou = ks.periodo_que_entrou AND s.n_periodos >= ks.k) AS n_alcancaram,
       (SELECT count(*) FROM student_features s WHERE s.cod_curso = ks.cod_curso
            AND s.periodo_que_entrou = ks.periodo_que_entrou AND s.n_periodos >= ks.k) * 100.0 / ks.n_coorte AS pct
FROM ks
