WITH e AS (
    SELECT event_id, mat_id, UPPER(regexp_replace(situacao_nova, '^\s+|\s+$', '', 'g')) AS situacao,
           vigente_desde, recebido_em
    FROM (SELECT DISTINCT ON (event_id) * FROM status_events)
), ordered AS (
    SELECT *, lag(situacao) OVER (PARTITION BY mat_id ORDER BY vigente_desde, recebido_em, event_id) AS anterior
    FROM e
), opened AS (
    SELECT *, row_number() OVER (PARTITION BY mat_id ORDER BY vigente_desde, recebido_em, event_id) AS k
    FROM ordered WHERE anterior IS NULL OR anterior <> situacao
)
SELECT a.situacao AS de, b.situacao AS para, count(*) AS n, count(DISTINCT a.mat_id) AS n_alunos
FROM opened a JOIN opened b ON a.mat_id = b.mat_id AND b.k = a.k + 1
GROUP BY ALL
