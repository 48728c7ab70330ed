WITH f AS (
    SELECT attempt_id, lancado_em, ano, semestre,
           CASE WHEN (ano = 2011 AND semestre = 3) OR (ano = 2014 AND semestre = 3) OR (ano = 2018 AND semestre = 4)
                  OR (ano = 2019 AND semestre = 4) OR (ano = 2020 AND semestre = 3) THEN 2 ELSE semestre END AS semestre_ajustado
    FROM course_attempts
)
SELECT *, CAST(CAST(ano AS VARCHAR) || '.' || CAST(semestre_ajustado AS VARCHAR) AS DOUBLE) AS periodo_que_cursou FROM f
