WITH e AS (SELECT DISTINCT ON (event_id) * FROM status_events)
SELECT event_id, mat_id, UPPER(regexp_replace(situacao_nova, '^\s+|\s+$', '', 'g')) AS situacao_nova,
       vigente_desde, recebido_em, origem, motivo,
       (epoch_us(recebido_em) - epoch_us(vigente_desde)) / 3600000000.0 AS atraso_horas,
       mat_id IN (SELECT mat_id FROM student_register WHERE mat_id IS NOT NULL) AS aluno_conhecido
FROM e
