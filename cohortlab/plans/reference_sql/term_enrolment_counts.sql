WITH last AS (
    SELECT attempt_id, max(lancado_em) AS m FROM course_attempts GROUP BY attempt_id
), cur AS (
    SELECT DISTINCT ON (a.attempt_id) a.* FROM course_attempts a JOIN last l ON a.attempt_id = l.attempt_id AND a.lancado_em = l.m
), ok AS (
    SELECT *,
           CAST(CAST(ano AS VARCHAR) || '.' || CAST(CASE WHEN (ano = 2011 AND semestre = 3) OR (ano = 2014 AND semestre = 3)
                OR (ano = 2018 AND semestre = 4) OR (ano = 2019 AND semestre = 4) OR (ano = 2020 AND semestre = 3)
                THEN 2 ELSE semestre END AS VARCHAR) AS DOUBLE) AS periodo
    FROM cur WHERE mat_id IS NOT NULL AND ano IS NOT NULL AND semestre IS NOT NULL
)
SELECT periodo, count(DISTINCT mat_id) AS n_alunos, count(*) AS n_tentativas, count(DISTINCT cod_disciplina) AS n_disciplinas,
       count(*) FILTER (WHERE (ano = 2020 AND semestre = 3) OR (ano = 2021 AND semestre IN (1, 2))) AS n_online
FROM ok GROUP BY periodo
