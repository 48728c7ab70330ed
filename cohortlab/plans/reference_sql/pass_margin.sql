SELECT attempt_id, lancado_em, situacao, media_final,
       CASE WHEN situacao IN ('CANCELADO', 'TRANCADO') OR isnan(media_final) THEN NULL ELSE media_final - 6.0 END AS diff_nota
FROM course_attempts
