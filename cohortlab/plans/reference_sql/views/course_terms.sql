-- Current attempts at named courses with their folded term and outcome.
SELECT mat_id, cod_disciplina AS c,
       CAST(CAST(ano AS VARCHAR) || '.' || CAST(CASE WHEN (ano = 2011 AND semestre = 3) OR (ano = 2014 AND semestre = 3)
            OR (ano = 2018 AND semestre = 4) OR (ano = 2019 AND semestre = 4) OR (ano = 2020 AND semestre = 3)
            THEN 2 ELSE semestre END AS VARCHAR) AS DOUBLE) AS t,
       coalesce(situacao = 'APROVADO', false) AS ok,
       coalesce(situacao IN ('REPROVADO POR NOTA', 'REPROVADO NOTA E FALTA', 'REPROVADO POR FALTA'), false) AS bad
FROM current_attempts WHERE cod_disciplina IS NOT NULL
