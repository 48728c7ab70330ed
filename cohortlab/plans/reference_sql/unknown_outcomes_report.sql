WITH p AS (SELECT DISTINCT ON (attempt_id, lancado_em) * FROM course_attempts),
u AS (
    SELECT situacao AS valor, count(*) AS n_postagens, count(DISTINCT mat_id) AS n_alunos FROM p
    WHERE situacao IS NULL OR situacao NOT IN ('APROVADO', 'REPROVADO POR NOTA', 'REPROVADO NOTA E FALTA',
                                                'REPROVADO POR FALTA', 'TRANCADO', 'CANCELADO')
    GROUP BY situacao
)
SELECT valor, UPPER(regexp_replace(valor, '^\s+|\s+$', '', 'g')) AS valor_ajustado,
       coalesce(UPPER(regexp_replace(valor, '^\s+|\s+$', '', 'g')) IN ('APROVADO', 'REPROVADO POR NOTA',
                'REPROVADO NOTA E FALTA', 'REPROVADO POR FALTA', 'TRANCADO', 'CANCELADO'), false) AS reconhecivel,
       n_postagens, n_alunos
FROM u
