SELECT attempt_id, mat_id, ano, semestre, cod_disciplina, lancado_em,
       CASE WHEN mat_id IS NULL THEN 'sem_aluno' ELSE 'aluno_desconhecido' END AS motivo
FROM (SELECT DISTINCT ON (attempt_id, lancado_em) * FROM course_attempts) p
WHERE mat_id IS NULL OR NOT EXISTS (SELECT 1 FROM student_register r WHERE r.mat_id = p.mat_id)
