WITH RECURSIVE rows AS (
    SELECT a.*, CASE WHEN a.media_final = 0 THEN 0.0 ELSE m.mean END AS coeficiente_semestral
    FROM attempt_terms a LEFT JOIN (
        SELECT mat_id, periodo_que_fez_a_disciplina AS o, avg(media_final) AS mean FROM attempt_terms
        WHERE (situacao IS NULL OR situacao NOT IN ('TRANCADO', 'CANCELADO')) AND NOT isnan(media_final) GROUP BY ALL
    ) m ON a.mat_id = m.mat_id AND a.periodo_que_fez_a_disciplina = m.o
    WHERE a.mat_id IS NOT NULL AND a.periodo_que_fez_a_disciplina IS NOT NULL
), s AS (
    SELECT mat_id, periodo_que_fez_a_disciplina AS i, max(coeficiente_semestral) AS s FROM rows GROUP BY ALL
), act AS (
    SELECT mat_id, bool_or(situacao IS NULL OR situacao NOT IN ('TRANCADO', 'CANCELADO')) AS active FROM rows GROUP BY mat_id
), rec AS (
    SELECT mat_id, i, s AS a FROM s WHERE i = 1
    UNION ALL
    SELECT s.mat_id, s.i,
           CASE WHEN act.active AND s.s = 0 THEN rec.a WHEN act.active AND s.i = 2 THEN s.s ELSE (rec.a + s.s) / 2 END
    FROM rec JOIN s ON s.mat_id = rec.mat_id AND s.i = rec.i + 1 JOIN act ON act.mat_id = s.mat_id
)
SELECT r.attempt_id, r.lancado_em, r.mat_id, r.periodo_que_fez_a_disciplina, r.coeficiente_semestral,
       rec.a AS coeficiente_acumulado
FROM rows r JOIN rec ON r.mat_id = rec.mat_id AND r.periodo_que_fez_a_disciplina = rec.i
