-- Per course and moment (before, at or after the usual term ordinal): students by
-- the outcome of their first term with the course.
WITH r AS (
    SELECT mat_id, cod_disciplina AS c, periodo_que_fez_a_disciplina AS p, situacao_agrupada AS g,
           min(periodo_que_fez_a_disciplina) OVER (PARTITION BY mat_id, cod_disciplina) AS f
    FROM feature_rows WHERE cod_disciplina IS NOT NULL
), s AS (
    SELECT mat_id, c, f, coalesce(bool_or(g = 'APROVADO'), false) AS ok, coalesce(bool_or(g = 'REPROVADO'), false) AS bad
    FROM r WHERE p = f GROUP BY mat_id, c, f
), u AS (
    SELECT DISTINCT ON (c) c, f AS usual FROM (SELECT c, f, count(*) AS n FROM s GROUP BY c, f) ORDER BY c, n DESC, f
)
SELECT s.c AS cod_disciplina, CASE WHEN f < usual THEN 'antes' WHEN f > usual THEN 'depois' ELSE 'no_usual' END AS momento,
       CAST(any_value(usual) AS INTEGER) AS periodo_usual, count(*) AS n_alunos,
       count(*) FILTER (WHERE ok) AS n_aprovados, count(*) FILTER (WHERE bad AND NOT ok) AS n_reprovados,
       CAST(count(*) FILTER (WHERE ok) AS DOUBLE) / NULLIF(count(*) FILTER (WHERE ok OR bad), 0) AS taxa_aprovacao
FROM s JOIN u ON s.c = u.c GROUP BY s.c, momento
