-- The last change of status, in event order, that was in effect at each posting.
WITH e AS (
    SELECT event_id, mat_id, UPPER(regexp_replace(situacao_nova, '^\s+|\s+$', '', 'g')) AS situacao,
           vigente_desde, recebido_em
    FROM (SELECT DISTINCT ON (event_id) * FROM status_events)
), changes AS (
    SELECT * FROM e
    QUALIFY coalesce(situacao <> lag(situacao) OVER (PARTITION BY mat_id ORDER BY vigente_desde, recebido_em, event_id), true)
), p AS (
    SELECT DISTINCT ON (attempt_id, lancado_em) attempt_id, lancado_em, mat_id, situacao FROM course_attempts
), held AS (
    SELECT p.*, c.situacao AS situacao_aluno, c.vigente_desde AS valido_desde
    FROM p LEFT JOIN changes c ON c.mat_id = p.mat_id AND c.vigente_desde <= p.lancado_em
    QUALIFY row_number() OVER (PARTITION BY attempt_id, lancado_em ORDER BY c.vigente_desde DESC, recebido_em DESC, event_id DESC) = 1
)
SELECT attempt_id, lancado_em, mat_id, situacao, situacao_aluno, valido_desde,
       coalesce(situacao_aluno IN ('TRANCADO', 'DESISTENTE', 'TRANSFERIDO', 'DESLIGADO'), false) AS afastado
FROM held
