WITH m AS (
    SELECT mat_id, periodo_que_fez_a_disciplina AS o, avg(media_final) AS mean
    FROM attempt_terms
    WHERE mat_id IS NOT NULL AND periodo_que_fez_a_disciplina IS NOT NULL
      AND (situacao IS NULL OR situacao NOT IN ('TRANCADO', 'CANCELADO')) AND NOT isnan(media_final)
    GROUP BY ALL
)
SELECT a.attempt_id, a.lancado_em, a.mat_id, a.periodo_que_fez_a_disciplina, a.media_final,
       CASE WHEN a.media_final = 0 THEN 0.0 ELSE m.mean END AS coeficiente_semestral
FROM attempt_terms a LEFT JOIN m ON a.mat_id = m.mat_id AND a.periodo_que_fez_a_disciplina = m.o
