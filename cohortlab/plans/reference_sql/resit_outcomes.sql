SELECT cod_disciplina, count(*) AS n_tentativas,
       count(*) FILTER (WHERE exame_especial IS NOT NULL) AS n_com_exame,
       count(*) FILTER (WHERE exame_especial IS NOT NULL AND situacao = 'APROVADO') AS n_aprovados_com_exame,
       CAST(count(*) FILTER (WHERE exame_especial IS NOT NULL AND situacao = 'APROVADO') AS DOUBLE)
           / NULLIF(count(*) FILTER (WHERE exame_especial IS NOT NULL), 0) AS taxa
FROM current_attempts WHERE cod_disciplina IS NOT NULL GROUP BY cod_disciplina
