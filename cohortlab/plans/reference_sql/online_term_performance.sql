SELECT coalesce(tag_online = '1', false) AS online, count(*) AS n_tentativas, count(DISTINCT mat_id) AS n_alunos,
       avg(media_final) FILTER (WHERE situacao_agrupada IS NULL OR situacao_agrupada NOT IN ('TRANCADO', 'CANCELADO')) AS media,
       CAST(count(*) FILTER (WHERE situacao_agrupada = 'APROVADO') AS DOUBLE)
           / NULLIF(count(*) FILTER (WHERE situacao_agrupada IN ('APROVADO', 'REPROVADO')), 0) AS taxa_aprovacao
FROM feature_rows GROUP BY ALL
