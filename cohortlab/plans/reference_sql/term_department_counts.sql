WITH k AS (SELECT * FROM attempt_terms WHERE mat_id IS NOT NULL AND periodo_que_fez_a_disciplina IS NOT NULL),
d AS (
    SELECT mat_id, periodo_que_fez_a_disciplina AS o, cod_departamento AS dep, count(cod_disciplina) AS n
    FROM k WHERE cod_departamento IN ('DECEA', 'DECSI', 'DEELT', 'DEENP') GROUP BY ALL
), wide AS (
    SELECT mat_id, o,
           coalesce(sum(n) FILTER (WHERE dep = 'DECEA'), 0) AS decea, coalesce(sum(n) FILTER (WHERE dep = 'DECSI'), 0) AS decsi,
           coalesce(sum(n) FILTER (WHERE dep = 'DEELT'), 0) AS deelt, coalesce(sum(n) FILTER (WHERE dep = 'DEENP'), 0) AS deenp
    FROM d GROUP BY mat_id, o
)
SELECT a.attempt_id, a.lancado_em, a.mat_id, a.periodo_que_fez_a_disciplina,
       CAST(w.decea AS BIGINT) AS qnt_departamento_decea, CAST(w.decsi AS BIGINT) AS qnt_departamento_decsi,
       CAST(w.deelt AS BIGINT) AS qnt_departamento_deelt, CAST(w.deenp AS BIGINT) AS qnt_departamento_deenp
FROM attempt_terms a LEFT JOIN wide w ON a.mat_id = w.mat_id AND a.periodo_que_fez_a_disciplina = w.o
