SELECT cod_curso, count(*) AS n_alunos,
       count(*) FILTER (WHERE flag_situacao = 'passou_do_tempo') AS n_passou_do_tempo,
       count(*) FILTER (WHERE flag_situacao = 'no_tempo') AS n_no_tempo,
       count(*) FILTER (WHERE flag_situacao IS NULL) AS n_sem_flag,
       count(*) FILTER (WHERE flag_situacao = 'passou_do_tempo') * 100.0
           / NULLIF(count(*) FILTER (WHERE flag_situacao IS NOT NULL), 0) AS pct_passou
FROM student_features GROUP BY cod_curso
