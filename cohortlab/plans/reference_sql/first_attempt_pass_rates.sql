WITH t AS (
    SELECT mat_id, cod_disciplina, situacao, attempt_id,
           CAST(CAST(ano AS VARCHAR) || '.' || CAST(CASE WHEN (ano = 2011 AND semestre = 3) OR (ano = 2014 AND semestre = 3)
                OR (ano = 2018 AND semestre = 4) OR (ano = 2019 AND semestre = 4) OR (ano = 2020 AND semestre = 3)
                THEN 2 ELSE semestre END AS VARCHAR) AS DOUBLE) AS periodo
    FROM current_attempts WHERE cod_disciplina IS NOT NULL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY mat_id, cod_disciplina ORDER BY periodo, attempt_id) AS r,
           count(*) OVER (PARTITION BY mat_id, cod_disciplina) AS n
    FROM t
)
SELECT cod_disciplina, count(*) AS n_alunos,
       count(*) FILTER (WHERE situacao = 'APROVADO') AS n_aprovados_primeira,
       count(*) FILTER (WHERE n > 1) AS n_repetentes,
       count(*) FILTER (WHERE situacao = 'APROVADO') * 1.0 / count(*) AS taxa_primeira
FROM ranked WHERE r = 1 GROUP BY cod_disciplina
