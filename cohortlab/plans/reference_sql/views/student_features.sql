-- One feature row per accepted student.
WITH terms AS (
    SELECT mat_id, count(DISTINCT CAST(CAST(ano AS VARCHAR) || '.' || CAST(CASE WHEN (ano = 2011 AND semestre = 3)
                OR (ano = 2014 AND semestre = 3) OR (ano = 2018 AND semestre = 4) OR (ano = 2019 AND semestre = 4)
                OR (ano = 2020 AND semestre = 3) THEN 2 ELSE semestre END AS VARCHAR) AS DOUBLE)) AS n
    FROM course_attempts WHERE mat_id IS NOT NULL AND ano IS NOT NULL AND semestre IS NOT NULL GROUP BY mat_id
), base AS (
    SELECT r.*, CASE WHEN r.cod_curso IN ('PJM', 'CJM', 'EJM') THEN 10 WHEN r.cod_curso = 'SJM' THEN 8 END AS total,
           CASE WHEN isnan(r.carga_horaria_cursada) THEN NULL ELSE r.carga_horaria_cursada END AS feito,
           CASE WHEN isnan(r.carga_horaria_curso) THEN NULL ELSE r.carga_horaria_curso END AS exigido,
           CAST(coalesce(t.n, 0) AS INTEGER) AS n_periodos
    FROM current_register r LEFT JOIN terms t ON r.mat_id = t.mat_id
)
SELECT mat_id, cod_curso, descricao_situacao_aluno,
       CAST(CAST(ano_de_admissao AS VARCHAR) || '.' || CAST(semestre_de_admissao AS VARCHAR) AS DOUBLE) AS periodo_que_entrou,
       CAST(ano_de_admissao - ano_nascimento AS INTEGER) AS idade_que_entrou,
       coalesce(cidade_nascimento, 'JOAO MONLEVADE') AS cidade_nascimento,
       CASE WHEN cidade_nascimento IN ('JOAO MONLEVADE', 'ITABIRA', 'BELA VISTA DE MINAS', 'SAO GONCALO DO RIO ABAIXO',
            'RIO PIRACICABA', 'ALVINOPOLIS', 'BARAO DE COCAIS', 'SAO DOMINGOS DO PRATANOVA ERA', 'SANTA BARBARA')
            THEN 1 ELSE 0 END AS regiao_proxima,
       coalesce(classificacao_vestibular, 0) AS classificacao_vestibular,
       CASE WHEN pontuacao_vestibular IS NULL OR isnan(pontuacao_vestibular) THEN 0.0 ELSE pontuacao_vestibular END
           AS pontuacao_vestibular,
       CASE WHEN feito IS NULL OR exigido IS NULL THEN 0.0
            WHEN exigido = 0 AND feito = 0 THEN 0.0
            WHEN exigido = 0 AND feito > 0 THEN CAST('infinity' AS DOUBLE)
            WHEN exigido = 0 THEN CAST('-infinity' AS DOUBLE)
            ELSE feito * 100 / exigido END AS pct_cursado,
       n_periodos, max_n_periodos, total AS n_semestres_total_curso,
       CASE WHEN max_n_periodos > total THEN 'passou_do_tempo' WHEN max_n_periodos <= total THEN 'no_tempo' END
           AS flag_situacao
FROM base
