SELECT s.regiao_proxima, count(*) AS n_alunos, avg(f.coeficiente_final) AS media_coeficiente,
       count(*) FILTER (WHERE s.flag_situacao = 'passou_do_tempo') AS n_passou_do_tempo,
       avg(s.idade_que_entrou) AS media_idade
FROM student_features s LEFT JOIN final_scores f ON s.mat_id = f.mat_id
GROUP BY s.regiao_proxima
