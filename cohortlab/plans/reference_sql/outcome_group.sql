SELECT attempt_id, lancado_em, situacao,
       CASE WHEN situacao IN ('REPROVADO POR NOTA', 'REPROVADO NOTA E FALTA', 'REPROVADO POR FALTA') THEN 'REPROVADO'
            WHEN situacao IN ('TRANCADO', 'CANCELADO', 'APROVADO') THEN situacao END AS situacao_agrupada
FROM course_attempts
