WITH f AS (
    SELECT mat_id, attempt_id,
           CAST(CAST(ano AS VARCHAR) || '.' || CAST(CASE WHEN (ano = 2011 AND semestre = 3) OR (ano = 2014 AND semestre = 3)
                OR (ano = 2018 AND semestre = 4) OR (ano = 2019 AND semestre = 4) OR (ano = 2020 AND semestre = 3)
                THEN 2 ELSE semestre END AS VARCHAR) AS DOUBLE) AS t
    FROM course_attempts WHERE mat_id IS NOT NULL AND ano IS NOT NULL AND semestre IS NOT NULL
)
SELECT mat_id, CAST(count(DISTINCT t) AS INTEGER) AS n_periodos, min(t) AS primeiro_periodo, max(t) AS ultimo_periodo,
       count(DISTINCT attempt_id) AS n_tentativas
FROM f GROUP BY mat_id
