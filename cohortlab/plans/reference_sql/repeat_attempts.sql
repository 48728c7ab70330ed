WITH t AS (
    SELECT mat_id, cod_disciplina, situacao,
           CAST(CAST(ano AS VARCHAR) || '.' || CAST(CASE WHEN (ano = 2011 AND semestre = 3) OR (ano = 2014 AND semestre = 3)
                OR (ano = 2018 AND semestre = 4) OR (ano = 2019 AND semestre = 4) OR (ano = 2020 AND semestre = 3)
                THEN 2 ELSE semestre END AS VARCHAR) AS DOUBLE) AS periodo
    FROM current_attempts WHERE cod_disciplina IS NOT NULL
)
SELECT mat_id, cod_disciplina, count(*) AS n_tentativas,
       count(*) FILTER (WHERE situacao = 'APROVADO') AS n_aprovacoes,
       min(periodo) AS primeiro_periodo, max(periodo) AS ultimo_periodo,
       count(*) FILTER (WHERE situacao = 'APROVADO') > 0 AS aprovado
FROM t GROUP BY mat_id, cod_disciplina HAVING count(*) >= 2
