-- One row per student and term of feature_rows: counts, term mean, largest
-- row-level term mean and running score (recursive).
WITH RECURSIVE keyed AS (
    SELECT *, periodo_que_fez_a_disciplina AS o FROM feature_rows
), counts AS (
    SELECT mat_id, o,
        count(cod_disciplina) FILTER (WHERE situacao_agrupada = 'APROVADO') AS ap,
        count(cod_disciplina) FILTER (WHERE situacao_agrupada = 'REPROVADO') AS rp,
        count(cod_disciplina) FILTER (WHERE situacao_agrupada = 'TRANCADO') AS tr,
        count(cod_disciplina) FILTER (WHERE situacao_agrupada = 'CANCELADO') AS ca,
        count(*) FILTER (WHERE situacao_agrupada IN ('APROVADO', 'REPROVADO', 'TRANCADO', 'CANCELADO')) > 0 AS any_outcome,
        count(cod_disciplina) FILTER (WHERE cod_departamento = 'DECEA') AS decea,
        count(cod_disciplina) FILTER (WHERE cod_departamento = 'DECSI') AS decsi,
        count(cod_disciplina) FILTER (WHERE cod_departamento = 'DEELT') AS deelt,
        count(cod_disciplina) FILTER (WHERE cod_departamento = 'DEENP') AS deenp,
        count(*) FILTER (WHERE cod_departamento IN ('DECEA', 'DECSI', 'DEELT', 'DEENP')) > 0 AS any_dep,
        count(cod_disciplina) FILTER (WHERE carater = 'O') AS obr,
        count(cod_disciplina) FILTER (WHERE carater = 'F') AS fac,
        count(cod_disciplina) FILTER (WHERE carater = 'E') AS ele,
        count(*) FILTER (WHERE carater IN ('O', 'F', 'E')) > 0 AS any_kind,
        avg(media_final) FILTER (WHERE (situacao IS NULL OR situacao NOT IN ('TRANCADO', 'CANCELADO'))
                                 AND NOT isnan(media_final)) AS mean,
        count(*) AS n_rows,
        bool_or(coalesce(tag_online = '1', false)) AS online,
        min(periodo_que_cursou) AS periodo_que_cursou
    FROM keyed GROUP BY mat_id, o
), row_scores AS (
    SELECT k.mat_id, k.o, CASE WHEN k.media_final = 0 THEN 0.0 ELSE c.mean END AS coef
    FROM keyed k JOIN counts c ON k.mat_id = c.mat_id AND k.o = c.o
), s AS (
    SELECT mat_id, o AS i, max(coef) AS s FROM row_scores GROUP BY mat_id, o
), act AS (
    SELECT mat_id, bool_or(situacao IS NULL OR situacao NOT IN ('TRANCADO', 'CANCELADO')) AS active
    FROM keyed GROUP BY mat_id
), rec AS (
    SELECT s.mat_id, s.i, s.s AS a FROM s WHERE s.i = 1
    UNION ALL
    SELECT s.mat_id, s.i,
           CASE WHEN act.active AND s.s = 0 THEN rec.a
                WHEN act.active AND s.i = 2 THEN s.s
                ELSE (rec.a + s.s) / 2 END
    FROM rec JOIN s ON s.mat_id = rec.mat_id AND s.i = rec.i + 1 JOIN act ON act.mat_id = s.mat_id
)
SELECT c.*, s.s AS smax, rec.a AS coeficiente_acumulado
FROM counts c JOIN s ON s.mat_id = c.mat_id AND s.i = c.o JOIN rec ON rec.mat_id = c.mat_id AND rec.i = c.o
