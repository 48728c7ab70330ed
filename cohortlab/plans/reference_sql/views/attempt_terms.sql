-- Raw attempt rows with the folded term code and the term ordinal (null for
-- rows without a student or term).
WITH f AS (
    SELECT *,
           CAST(CAST(ano AS VARCHAR) || '.' || CAST(CASE WHEN (ano = 2011 AND semestre = 3) OR (ano = 2014 AND semestre = 3)
                OR (ano = 2018 AND semestre = 4) OR (ano = 2019 AND semestre = 4) OR (ano = 2020 AND semestre = 3)
                THEN 2 ELSE semestre END AS VARCHAR) AS DOUBLE) AS periodo_que_cursou
    FROM course_attempts
)
SELECT *,
       CASE WHEN mat_id IS NOT NULL AND periodo_que_cursou IS NOT NULL THEN
           CAST(dense_rank() OVER (PARTITION BY mat_id, periodo_que_cursou IS NULL ORDER BY periodo_que_cursou) AS INTEGER)
       END AS periodo_que_fez_a_disciplina,
       CASE WHEN situacao IN ('REPROVADO POR NOTA', 'REPROVADO NOTA E FALTA', 'REPROVADO POR FALTA') THEN 'REPROVADO'
            WHEN situacao IN ('TRANCADO', 'CANCELADO', 'APROVADO') THEN situacao END AS situacao_agrupada
FROM f
