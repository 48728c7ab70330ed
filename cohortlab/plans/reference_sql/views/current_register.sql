-- Accepted current register: the latest distinct record of every student,
-- codes tidied, kept when the programme is known and the admission term is
-- complete with semester 1 or 2.
WITH records AS (
    SELECT DISTINCT ON (mat_id, atualizado_em) * FROM student_register WHERE mat_id IS NOT NULL
), versions AS (
    SELECT mat_id, max(atualizado_em) AS last_update, count(*) AS n_versoes FROM records GROUP BY mat_id
), latest AS (
    SELECT r.*, v.n_versoes
    FROM records r JOIN versions v ON r.mat_id = v.mat_id AND r.atualizado_em = v.last_update
), tidy AS (
    SELECT mat_id,
           NULLIF(UPPER(regexp_replace(cod_curso, '^\s+|\s+$', '', 'g')), '') AS cod_curso,
           NULLIF(UPPER(regexp_replace(descricao_situacao_aluno, '^\s+|\s+$', '', 'g')), '') AS descricao_situacao_aluno,
           ano_de_admissao, semestre_de_admissao, ano_nascimento, data_nascimento,
           NULLIF(UPPER(regexp_replace(cidade_nascimento, '^\s+|\s+$', '', 'g')), '') AS cidade_nascimento,
           classificacao_vestibular, pontuacao_vestibular, carga_horaria_cursada, carga_horaria_curso,
           max_n_periodos, atualizado_em, n_versoes
    FROM latest
)
SELECT * FROM tidy
WHERE cod_curso IN ('PJM', 'CJM', 'EJM', 'SJM', 'AJM')
  AND ano_de_admissao IS NOT NULL AND semestre_de_admissao IN (1, 2)
