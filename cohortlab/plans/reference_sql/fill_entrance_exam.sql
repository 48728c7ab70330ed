SELECT mat_id, coalesce(classificacao_vestibular, 0) AS classificacao_vestibular,
       CASE WHEN pontuacao_vestibular IS NULL OR isnan(pontuacao_vestibular) THEN 0.0 ELSE pontuacao_vestibular END
           AS pontuacao_vestibular
FROM student_register
