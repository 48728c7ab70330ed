WITH adm AS (
    SELECT mat_id FROM student_register WHERE mat_id IS NOT NULL GROUP BY mat_id
    HAVING count(DISTINCT (ano_de_admissao, semestre_de_admissao)) = 1
       AND bool_and(ano_de_admissao IS NOT NULL AND semestre_de_admissao IS NOT NULL)
), pairs AS (
    SELECT a.*, CAST(r.ano_de_admissao AS INTEGER) AS ano_de_admissao, CAST(r.semestre_de_admissao AS INTEGER) AS semestre_de_admissao
    FROM course_attempts a JOIN student_register r ON a.mat_id = r.mat_id
    WHERE a.mat_id IN (SELECT mat_id FROM adm) AND a.ano IS NOT NULL AND a.semestre IS NOT NULL
), t AS (
    SELECT *,
           CAST(CAST(ano_de_admissao AS VARCHAR) || '.' || CAST(semestre_de_admissao AS VARCHAR) AS DOUBLE) AS periodo_que_entrou,
           CAST(CAST(ano AS VARCHAR) || '.' || CAST(CASE WHEN (ano = 2011 AND semestre = 3) OR (ano = 2014 AND semestre = 3)
                OR (ano = 2018 AND semestre = 4) OR (ano = 2019 AND semestre = 4) OR (ano = 2020 AND semestre = 3)
                THEN 2 ELSE semestre END AS VARCHAR) AS DOUBLE) AS periodo_que_cursou,
           CASE WHEN (ano = 2020 AND semestre = 3) OR (ano = 2021 AND semestre IN (1, 2)) THEN '1' END AS tag_online
    FROM pairs
)
SELECT *, CAST(dense_rank() OVER (PARTITION BY mat_id ORDER BY periodo_que_cursou) AS INTEGER) AS periodo_que_fez_a_disciplina
FROM t
