-- Every posting that follows another of the same attempt, with outcome and grade before and after.
WITH p AS (
    SELECT DISTINCT attempt_id, lancado_em, mat_id, cod_disciplina,
           NULLIF(UPPER(regexp_replace(situacao, '^\s+|\s+$', '', 'g')), '') AS s,
           CASE WHEN isnan(media_final) THEN NULL ELSE media_final END AS m
    FROM course_attempts
), o AS (
    SELECT *, lag(lancado_em) OVER w AS t0, lag(s) OVER w AS s0, lag(m) OVER w AS m0, row_number() OVER w AS r
    FROM p WINDOW w AS (PARTITION BY attempt_id ORDER BY lancado_em)
)
SELECT attempt_id, lancado_em, t0 AS lancado_antes, mat_id, cod_disciplina, s0 AS situacao_antes, s AS situacao_depois,
       m0 AS media_antes, m AS media_depois,
       CASE WHEN s = 'APROVADO' AND s0 IS DISTINCT FROM 'APROVADO' THEN 'aprovou'
            WHEN s0 = 'APROVADO' AND s IS DISTINCT FROM 'APROVADO' THEN 'perdeu_aprovacao'
            WHEN s IS DISTINCT FROM s0 OR m IS DISTINCT FROM m0 THEN 'outra' ELSE 'nenhuma' END AS mudanca
FROM o WHERE r > 1
