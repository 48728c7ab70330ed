SELECT a.attempt_id, a.mat_id, a.ano, a.semestre, a.lancado_em,
       CAST(r.ano_de_admissao AS INTEGER) AS ano_de_admissao, CAST(r.semestre_de_admissao AS INTEGER) AS semestre_de_admissao
FROM course_attempts a JOIN student_register r ON a.mat_id = r.mat_id
