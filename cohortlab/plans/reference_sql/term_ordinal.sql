WITH f AS (
    SELECT attempt_id, lancado_em, mat_id,
           CAST(CAST(ano AS VARCHAR) || '.' || CAST(CASE WHEN (ano = 2011 AND semestre = 3) OR (ano = 2014 AND semestre = 3)
                OR (ano = 2018 AND semestre = 4) OR (ano = 2019 AND semestre = 4) OR (ano = 2020 AND semestre = 3)
                THEN 2 ELSE semestre END AS VARCHAR) AS DOUBLE) AS periodo_que_cursou
    FROM course_attempts
), terms AS (
    SELECT DISTINCT mat_id, periodo_que_cursou FROM f WHERE mat_id IS NOT NULL AND periodo_que_cursou IS NOT NULL
)
SELECT f.attempt_id, f.lancado_em, f.mat_id, f.periodo_que_cursou,
       CAST((SELECT count(*) FROM terms t WHERE t.mat_id = f.mat_id AND t.periodo_que_cursou <= f.periodo_que_cursou)
            AS INTEGER) AS periodo_que_fez_a_disciplina
FROM f WHERE f.mat_id IS NOT NULL AND f.periodo_que_cursou IS NOT NULL
UNION ALL
SELECT attempt_id, lancado_em, mat_id, periodo_que_cursou, NULL FROM f
WHERE mat_id IS NULL OR periodo_que_cursou IS NULL
