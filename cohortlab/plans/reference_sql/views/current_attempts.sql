-- Accepted current attempts: the latest distinct posting of every attempt,
-- kept when it has a student, a year and a semester from 1 to 4; outcome and
-- kind tidied, NaN grades as null.
WITH postings AS (
    SELECT DISTINCT ON (attempt_id, lancado_em) * FROM course_attempts WHERE attempt_id IS NOT NULL
), versions AS (
    SELECT attempt_id, max(lancado_em) AS last_posted, count(*) AS n_postagens
    FROM postings GROUP BY attempt_id
), latest AS (
    SELECT p.*, v.n_postagens
    FROM postings p JOIN versions v ON p.attempt_id = v.attempt_id AND p.lancado_em = v.last_posted
)
SELECT attempt_id, mat_id, ano, semestre, cod_disciplina, cod_departamento,
       NULLIF(UPPER(regexp_replace(carater, '^\s+|\s+$', '', 'g')), '') AS carater,
       NULLIF(UPPER(regexp_replace(situacao, '^\s+|\s+$', '', 'g')), '') AS situacao,
       CASE WHEN isnan(media_final) THEN NULL ELSE media_final END AS media_final,
       CASE WHEN isnan(exame_especial) THEN NULL ELSE exame_especial END AS exame_especial,
       lancado_em, observacao, n_postagens
FROM latest
WHERE mat_id IS NOT NULL AND ano IS NOT NULL AND semestre IS NOT NULL AND semestre BETWEEN 1 AND 4
