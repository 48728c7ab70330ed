WITH before_enem AS (
    SELECT cod_curso, descricao_situacao_aluno, count(*) AS n FROM student_register
    WHERE ano_de_admissao < 2011 AND cod_curso IS NOT NULL AND descricao_situacao_aluno IS NOT NULL GROUP BY ALL
), after_enem AS (
    SELECT cod_curso, descricao_situacao_aluno, count(*) AS n FROM student_register
    WHERE ano_de_admissao >= 2011 AND cod_curso IS NOT NULL AND descricao_situacao_aluno IS NOT NULL GROUP BY ALL
), merged AS (
    SELECT coalesce(b.cod_curso, a.cod_curso) AS cod_curso,
           coalesce(b.descricao_situacao_aluno, a.descricao_situacao_aluno) AS descricao_situacao_aluno,
           coalesce(b.n, 0) AS before_enem, coalesce(a.n, 0) AS after_enem
    FROM before_enem b FULL OUTER JOIN after_enem a
      ON b.cod_curso = a.cod_curso AND b.descricao_situacao_aluno = a.descricao_situacao_aluno
), with_total AS (
    SELECT * FROM merged
    UNION ALL
    SELECT 'total', NULL, coalesce(sum(before_enem), 0), coalesce(sum(after_enem), 0) FROM merged
)
SELECT cod_curso, descricao_situacao_aluno, CAST(before_enem AS BIGINT) AS before_enem,
       CAST(after_enem AS BIGINT) AS after_enem,
       before_enem * 100.0 / NULLIF((SELECT count(*) FROM before_enem), 0) AS pct_before,
       after_enem * 100.0 / NULLIF((SELECT count(*) FROM after_enem), 0) AS pct_after
FROM with_total
