WITH per_course AS (
    SELECT cod_departamento, cod_disciplina,
           count(*) FILTER (WHERE situacao IN ('REPROVADO POR NOTA', 'REPROVADO NOTA E FALTA', 'REPROVADO POR FALTA')) AS n_reprovacoes,
           count(*) AS n_tentativas
    FROM current_attempts
    WHERE cod_departamento IS NOT NULL AND cod_disciplina IS NOT NULL
    GROUP BY ALL
), ranked AS (
    SELECT a.cod_departamento, a.cod_disciplina, a.n_reprovacoes, a.n_tentativas,
           (SELECT count(*) FROM per_course b
             WHERE b.cod_departamento = a.cod_departamento AND b.n_reprovacoes > 0
               AND (b.n_reprovacoes > a.n_reprovacoes
                    OR (b.n_reprovacoes = a.n_reprovacoes AND b.cod_disciplina < a.cod_disciplina))) + 1 AS posicao
    FROM per_course a WHERE a.n_reprovacoes > 0
)
SELECT cod_departamento, CAST(posicao AS INTEGER) AS posicao, cod_disciplina, n_reprovacoes, n_tentativas
FROM ranked WHERE posicao <= 5
