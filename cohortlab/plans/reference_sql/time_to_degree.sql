SELECT s.cod_curso, count(*) AS n_formados, avg(s.n_periodos) AS media_periodos,
       CAST(min(s.n_periodos) AS INTEGER) AS min_periodos, CAST(max(s.n_periodos) AS INTEGER) AS max_periodos,
       count(*) FILTER (WHERE s.n_periodos <= s.n_semestres_total_curso) AS n_no_prazo
FROM student_features s JOIN current_status c ON s.mat_id = c.mat_id
WHERE c.situacao_atual = 'FORMADO'
GROUP BY s.cod_curso
