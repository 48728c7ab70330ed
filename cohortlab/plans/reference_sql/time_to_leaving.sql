-- current_status has the last event of a student, which may only repeat the status
-- that an earlier one began; the change itself is looked for here.
WITH e AS (
    SELECT event_id, mat_id, UPPER(regexp_replace(situacao_nova, '^\s+|\s+$', '', 'g')) AS situacao,
           vigente_desde, recebido_em
    FROM (SELECT DISTINCT ON (event_id) * FROM status_events)
), changes AS (
    SELECT * FROM e
    QUALIFY coalesce(situacao <> lag(situacao) OVER (PARTITION BY mat_id ORDER BY vigente_desde, recebido_em, event_id), true)
), last_change AS (
    SELECT * FROM changes
    QUALIFY row_number() OVER (PARTITION BY mat_id ORDER BY vigente_desde DESC, recebido_em DESC, event_id DESC) = 1
), s AS (
    SELECT r.cod_curso, coalesce(l.situacao IN ('DESISTENTE', 'TRANSFERIDO', 'DESLIGADO'), false) AS saiu,
           make_date(r.ano_de_admissao, CASE r.semestre_de_admissao WHEN 1 THEN 1 ELSE 7 END, 1) AS inicio,
           CASE WHEN l.situacao IN ('DESISTENTE', 'TRANSFERIDO', 'DESLIGADO', 'FORMADO') THEN l.vigente_desde
                ELSE (SELECT max(vigente_desde) FROM status_events) END AS fim
    FROM current_register r LEFT JOIN last_change l USING (mat_id)
), m AS (
    SELECT cod_curso, saiu, greatest(date_diff('month', inicio, CAST(fim AS DATE)), 0) AS meses FROM s
), chances AS (
    SELECT a.cod_curso, a.t, 1 - (SELECT count(*) FROM m WHERE m.cod_curso = a.cod_curso AND saiu AND meses = a.t)
           / (SELECT count(*) FROM m WHERE m.cod_curso = a.cod_curso AND meses >= a.t) AS fica
    FROM (SELECT DISTINCT cod_curso, meses AS t FROM m) a
), years AS (
    SELECT cod_curso, CAST(unnest(generate_series(1, max(meses) // 12)) AS INT) AS anos FROM m GROUP BY cod_curso
)
SELECT cod_curso, anos,
       (SELECT count(*) FROM m WHERE m.cod_curso = y.cod_curso AND meses >= 12 * anos) AS n_observados,
       (SELECT count(*) FROM m WHERE m.cod_curso = y.cod_curso AND saiu AND meses < 12 * anos) AS n_sairam,
       (SELECT coalesce(product(fica), 1) FROM chances c WHERE c.cod_curso = y.cod_curso AND t < 12 * anos) AS permanencia
FROM years y
