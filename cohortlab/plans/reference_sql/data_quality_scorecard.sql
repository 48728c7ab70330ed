SELECT 'student_register' AS tabela, (SELECT count(*) FROM student_register) AS n_linhas,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM student_register)) AS n_distintas,
       (SELECT count(DISTINCT mat_id) FROM student_register) AS n_chaves,
       (SELECT count(*) FROM (SELECT mat_id FROM (SELECT DISTINCT * FROM student_register) WHERE mat_id IS NOT NULL
                              GROUP BY mat_id HAVING count(*) > 1)) AS n_chaves_repetidas,
       CAST((SELECT (count(*) > count(mat_id))::INT + (count(*) > count(cod_curso))::INT
                  + (count(*) > count(descricao_situacao_aluno))::INT + (count(*) > count(ano_de_admissao))::INT
                  + (count(*) > count(semestre_de_admissao))::INT + (count(*) > count(ano_nascimento))::INT
                  + (count(*) > count(data_nascimento))::INT + (count(*) > count(cidade_nascimento))::INT
                  + (count(*) > count(classificacao_vestibular))::INT + (count(*) > count(pontuacao_vestibular))::INT
                  + (count(*) > count(carga_horaria_cursada))::INT + (count(*) > count(carga_horaria_curso))::INT
                  + (count(*) > count(max_n_periodos))::INT + (count(*) > count(atualizado_em))::INT
             FROM student_register) AS INTEGER) AS n_colunas_com_nulo
UNION ALL
SELECT 'course_attempts', (SELECT count(*) FROM course_attempts),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM course_attempts)),
       (SELECT count(DISTINCT attempt_id) FROM course_attempts),
       (SELECT count(*) FROM (SELECT attempt_id FROM (SELECT DISTINCT * FROM course_attempts) WHERE attempt_id IS NOT NULL
                              GROUP BY attempt_id HAVING count(*) > 1)),
       CAST((SELECT (count(*) > count(attempt_id))::INT + (count(*) > count(mat_id))::INT + (count(*) > count(ano))::INT
                  + (count(*) > count(semestre))::INT + (count(*) > count(cod_disciplina))::INT
                  + (count(*) > count(cod_departamento))::INT + (count(*) > count(carater))::INT
                  + (count(*) > count(situacao))::INT + (count(*) > count(media_final))::INT
                  + (count(*) > count(exame_especial))::INT + (count(*) > count(lancado_em))::INT
                  + (count(*) > count(observacao))::INT
             FROM course_attempts) AS INTEGER)
UNION ALL
SELECT 'status_events', (SELECT count(*) FROM status_events),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM status_events)),
       (SELECT count(DISTINCT event_id) FROM status_events),
       (SELECT count(*) FROM (SELECT event_id FROM (SELECT DISTINCT * FROM status_events) WHERE event_id IS NOT NULL
                              GROUP BY event_id HAVING count(*) > 1)),
       CAST((SELECT (count(*) > count(event_id))::INT + (count(*) > count(mat_id))::INT
                  + (count(*) > count(situacao_nova))::INT + (count(*) > count(vigente_desde))::INT
                  + (count(*) > count(recebido_em))::INT + (count(*) > count(origem))::INT + (count(*) > count(motivo))::INT
             FROM status_events) AS INTEGER)
UNION ALL
SELECT 'course_catalog', (SELECT count(*) FROM course_catalog),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM course_catalog)),
       (SELECT count(DISTINCT cod_disciplina) FROM course_catalog),
       (SELECT count(*) FROM (SELECT cod_disciplina FROM (SELECT DISTINCT * FROM course_catalog)
                              WHERE cod_disciplina IS NOT NULL GROUP BY cod_disciplina HAVING count(*) > 1)),
       CAST((SELECT (count(*) > count(cod_disciplina))::INT + (count(*) > count(nome_disciplina))::INT
                  + (count(*) > count(cod_departamento))::INT + (count(*) > count(carater))::INT
                  + (count(*) > count(carga_horaria))::INT + (count(*) > count(ativa))::INT
             FROM course_catalog) AS INTEGER)
UNION ALL
SELECT 'programmes', (SELECT count(*) FROM programmes),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM programmes)),
       (SELECT count(DISTINCT cod_curso) FROM programmes),
       (SELECT count(*) FROM (SELECT cod_curso FROM (SELECT DISTINCT * FROM programmes) WHERE cod_curso IS NOT NULL
                              GROUP BY cod_curso HAVING count(*) > 1)),
       CAST((SELECT (count(*) > count(cod_curso))::INT + (count(*) > count(nome_curso))::INT
                  + (count(*) > count(cod_departamento))::INT + (count(*) > count(n_semestres_previstos))::INT
                  + (count(*) > count(carga_horaria_total))::INT
             FROM programmes) AS INTEGER)
