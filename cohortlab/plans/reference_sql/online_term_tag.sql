SELECT attempt_id, lancado_em, ano, semestre,
       CASE WHEN (ano = 2020 AND semestre = 3) OR (ano = 2021 AND semestre IN (1, 2)) THEN '1' END AS tag_online
FROM course_attempts
