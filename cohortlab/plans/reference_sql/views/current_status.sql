-- Current status per student: the event with the greatest (effective time,
-- arrival time, event id) among distinct events.
WITH e AS (
    SELECT event_id, mat_id, UPPER(regexp_replace(situacao_nova, '^\s+|\s+$', '', 'g')) AS situacao_nova,
           vigente_desde, recebido_em
    FROM (SELECT DISTINCT ON (event_id) * FROM status_events)
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY mat_id ORDER BY vigente_desde DESC, recebido_em DESC, event_id DESC) AS r,
           count(*) OVER (PARTITION BY mat_id) AS n_eventos
    FROM e
)
SELECT mat_id, situacao_nova AS situacao_atual, vigente_desde, event_id, n_eventos FROM ranked WHERE r = 1
