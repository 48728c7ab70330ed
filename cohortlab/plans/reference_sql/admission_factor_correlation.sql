-- Per programme and admission factor: Pearson correlation with the final running score.
WITH s AS (
    SELECT r.cod_curso, f.coeficiente_final AS y, t.idade_que_entrou AS a, t.regiao_proxima AS b,
           r.classificacao_vestibular AS c, r.pontuacao_vestibular AS d
    FROM final_scores f JOIN current_register r ON f.mat_id = r.mat_id JOIN student_features t ON t.mat_id = r.mat_id
    WHERE f.coeficiente_final IS NOT NULL
), long AS (
    SELECT cod_curso, 'idade_que_entrou' AS fator, CAST(a AS DOUBLE) AS x, y FROM s
    UNION ALL SELECT cod_curso, 'regiao_proxima', CAST(b AS DOUBLE), y FROM s
    UNION ALL SELECT cod_curso, 'classificacao_vestibular', CAST(c AS DOUBLE), y FROM s
    UNION ALL SELECT cod_curso, 'pontuacao_vestibular', d, y FROM s
)
SELECT cod_curso, fator, count(*) AS n_alunos,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlacao
FROM long WHERE x IS NOT NULL AND isfinite(x) GROUP BY cod_curso, fator
