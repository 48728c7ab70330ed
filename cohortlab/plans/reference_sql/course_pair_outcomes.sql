-- Every two courses taken by a student in one term: how often one or both were failed.
WITH e AS (
    SELECT mat_id, t, c, bool_or(bad) AND NOT bool_or(ok) AS f FROM course_terms GROUP BY mat_id, t, c
)
SELECT a.c AS disciplina_a, b.c AS disciplina_b, count(*) AS n_juntas, count(*) FILTER (WHERE a.f) AS n_reprovou_a,
       count(*) FILTER (WHERE b.f) AS n_reprovou_b, count(*) FILTER (WHERE a.f AND b.f) AS n_reprovou_ambas,
       CAST(count(*) FILTER (WHERE a.f AND b.f) * count(*) AS DOUBLE)
           / NULLIF(count(*) FILTER (WHERE a.f) * count(*) FILTER (WHERE b.f), 0) AS associacao
FROM e a JOIN e b ON a.mat_id = b.mat_id AND a.t = b.t AND a.c < b.c
GROUP BY a.c, b.c
