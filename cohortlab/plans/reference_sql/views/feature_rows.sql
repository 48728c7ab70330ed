-- Cleaned current attempts of accepted students on their timeline.
WITH f AS (
    SELECT a.*,
           CAST(CAST(r.ano_de_admissao AS VARCHAR) || '.' || CAST(r.semestre_de_admissao AS VARCHAR) AS DOUBLE)
               AS periodo_que_entrou,
           CASE WHEN (a.ano = 2020 AND a.semestre = 3) OR (a.ano = 2021 AND a.semestre IN (1, 2)) THEN '1' END AS tag_online,
           CAST(CAST(a.ano AS VARCHAR) || '.' || CAST(CASE WHEN (a.ano = 2011 AND a.semestre = 3) OR (a.ano = 2014 AND a.semestre = 3)
                OR (a.ano = 2018 AND a.semestre = 4) OR (a.ano = 2019 AND a.semestre = 4) OR (a.ano = 2020 AND a.semestre = 3)
                THEN 2 ELSE a.semestre END AS VARCHAR) AS DOUBLE) AS periodo_que_cursou
    FROM current_attempts a JOIN current_register r ON a.mat_id = r.mat_id
)
SELECT *,
       CAST(dense_rank() OVER (PARTITION BY mat_id ORDER BY periodo_que_cursou) AS INTEGER) AS periodo_que_fez_a_disciplina,
       CASE WHEN situacao IN ('REPROVADO POR NOTA', 'REPROVADO NOTA E FALTA', 'REPROVADO POR FALTA') THEN 'REPROVADO'
            WHEN situacao IN ('TRANCADO', 'CANCELADO', 'APROVADO') THEN situacao END AS situacao_agrupada
FROM f
