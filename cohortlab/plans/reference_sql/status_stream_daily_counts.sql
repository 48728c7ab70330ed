WITH e AS (SELECT DISTINCT ON (event_id) * FROM status_events)
SELECT CAST(vigente_desde AS DATE) AS dia,
       UPPER(regexp_replace(situacao_nova, '^\s+|\s+$', '', 'g')) AS situacao,
       count(*) AS n_eventos, count(DISTINCT mat_id) AS n_alunos
FROM e GROUP BY ALL
