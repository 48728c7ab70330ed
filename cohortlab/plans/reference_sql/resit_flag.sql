SELECT attempt_id, lancado_em,
       CASE WHEN exame_especial IS NULL OR isnan(exame_especial) THEN 0 ELSE 1 END AS exame_especial
FROM course_attempts
