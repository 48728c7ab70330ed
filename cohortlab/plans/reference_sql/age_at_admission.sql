SELECT mat_id, ano_de_admissao, ano_nascimento, CAST(ano_de_admissao - ano_nascimento AS INTEGER) AS idade_que_entrou
FROM student_register
