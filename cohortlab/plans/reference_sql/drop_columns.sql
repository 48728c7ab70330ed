SELECT * EXCLUDE (classificacao_vestibular, pontuacao_vestibular) FROM student_register
