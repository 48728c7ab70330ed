WITH k AS (SELECT * FROM attempt_terms WHERE mat_id IS NOT NULL AND periodo_que_fez_a_disciplina IS NOT NULL),
d AS (
    SELECT mat_id, periodo_que_fez_a_disciplina AS o, carater AS kind, count(cod_disciplina) AS n
    FROM k WHERE carater IN ('O', 'F', 'E') GROUP BY ALL
), wide AS (
    SELECT mat_id, o,
           coalesce(sum(n) FILTER (WHERE kind = 'O'), 0) AS obr, coalesce(sum(n) FILTER (WHERE kind = 'F'), 0) AS fac,
           coalesce(sum(n) FILTER (WHERE kind = 'E'), 0) AS ele
    FROM d GROUP BY mat_id, o
)
SELECT a.attempt_id, a.lancado_em, a.mat_id, a.periodo_que_fez_a_disciplina,
       CAST(w.obr AS BIGINT) AS qnt_carater_obrigatoria, CAST(w.fac AS BIGINT) AS qnt_carater_facultativa,
       CAST(w.ele AS BIGINT) AS qnt_carater_eletiva
FROM attempt_terms a LEFT JOIN wide w ON a.mat_id = w.mat_id AND a.periodo_que_fez_a_disciplina = w.o
