SELECT * FROM student_register WHERE ano_de_admissao >= 2011
