WITH p AS (SELECT DISTINCT ON (attempt_id, lancado_em) * FROM course_attempts
           WHERE ano IS NOT NULL AND semestre IS NOT NULL)
SELECT ano, semestre, count(*) AS n_postagens,
       count(*) FILTER (WHERE year(lancado_em) > ano + 1) AS n_atrasadas,
       count(*) FILTER (WHERE year(lancado_em) > ano + 1) * 100.0 / count(*) AS pct_atrasadas,
       CAST(max(date_diff('day', make_date(ano + 2, 1, 1), CAST(lancado_em AS DATE)))
            FILTER (WHERE year(lancado_em) > ano + 1) AS INTEGER) AS atraso_max_dias
FROM p GROUP BY ano, semestre
