SELECT mat_id, count(*) AS n_registros, count(DISTINCT (ano_de_admissao, semestre_de_admissao)) AS n_admissoes,
       CAST(min(ano_de_admissao) AS INTEGER) AS menor_ano, CAST(max(ano_de_admissao) AS INTEGER) AS maior_ano
FROM student_register WHERE mat_id IS NOT NULL
GROUP BY mat_id HAVING count(DISTINCT (ano_de_admissao, semestre_de_admissao)) >= 2
