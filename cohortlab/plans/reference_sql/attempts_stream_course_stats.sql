SELECT cod_disciplina,
       CAST(CAST(ano AS VARCHAR) || '.' || CAST(CASE WHEN (ano = 2011 AND semestre = 3) OR (ano = 2014 AND semestre = 3)
            OR (ano = 2018 AND semestre = 4) OR (ano = 2019 AND semestre = 4) OR (ano = 2020 AND semestre = 3)
            THEN 2 ELSE semestre END AS VARCHAR) AS DOUBLE) AS periodo,
       count(*) AS n_tentativas, count(*) FILTER (WHERE situacao = 'APROVADO') AS n_aprovados
FROM current_attempts WHERE cod_disciplina IS NOT NULL
GROUP BY ALL
