WITH e AS (
    SELECT event_id, mat_id, UPPER(regexp_replace(situacao_nova, '^\s+|\s+$', '', 'g')) AS situacao,
           vigente_desde, recebido_em
    FROM (SELECT DISTINCT ON (event_id) * FROM status_events)
), ordered AS (
    SELECT *, lag(situacao) OVER (PARTITION BY mat_id ORDER BY vigente_desde, recebido_em, event_id) AS anterior
    FROM e
), opened AS (
    SELECT * FROM ordered WHERE anterior IS NULL OR anterior <> situacao
)
SELECT mat_id, event_id, situacao, vigente_desde AS valido_desde,
       lead(vigente_desde) OVER w AS valido_ate,
       lead(event_id) OVER w IS NULL AS atual
FROM opened
WINDOW w AS (PARTITION BY mat_id ORDER BY vigente_desde, recebido_em, event_id)
