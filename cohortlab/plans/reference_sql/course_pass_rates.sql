SELECT cod_disciplina,
       CAST(CAST(ano AS VARCHAR) || '.' || CAST(CASE WHEN (ano = 2011 AND semestre = 3) OR (ano = 2014 AND semestre = 3)
            OR (ano = 2018 AND semestre = 4) OR (ano = 2019 AND semestre = 4) OR (ano = 2020 AND semestre = 3)
            THEN 2 ELSE semestre END AS VARCHAR) AS DOUBLE) AS periodo,
       count(*) AS n_tentativas,
       count(*) FILTER (WHERE situacao = 'APROVADO') AS n_aprovados,
       count(*) FILTER (WHERE situacao IN ('REPROVADO POR NOTA', 'REPROVADO NOTA E FALTA', 'REPROVADO POR FALTA')) AS n_reprovados,
       count(*) FILTER (WHERE situacao IN ('TRANCADO', 'CANCELADO')) AS n_desistencias,
       CAST(count(*) FILTER (WHERE situacao = 'APROVADO') AS DOUBLE) / NULLIF(count(*) FILTER (WHERE situacao IN
            ('APROVADO', 'REPROVADO POR NOTA', 'REPROVADO NOTA E FALTA', 'REPROVADO POR FALTA')), 0) AS taxa_aprovacao,
       avg(media_final) FILTER (WHERE situacao IS NULL OR situacao NOT IN ('TRANCADO', 'CANCELADO')) AS media
FROM current_attempts
WHERE cod_disciplina IS NOT NULL
GROUP BY ALL
