-- Every active student is compared with every course on offer.
WITH a AS (
    SELECT r.mat_id FROM current_register r JOIN current_status s USING (mat_id) WHERE s.situacao_atual = 'ATIVO'
), t AS (
    SELECT mat_id, cod_disciplina, bool_or(coalesce(situacao = 'APROVADO', false)) AS ok FROM current_attempts GROUP BY ALL
), q AS (
    SELECT DISTINCT cod_disciplina, cod_requisito FROM course_prerequisites
), each AS (
    SELECT c.cod_disciplina, a.mat_id, t.ok, count(q.cod_requisito) - count(*) FILTER (WHERE p.ok) AS falta
    FROM course_catalog c CROSS JOIN a
    LEFT JOIN t ON t.mat_id = a.mat_id AND t.cod_disciplina = c.cod_disciplina
    LEFT JOIN q ON q.cod_disciplina = c.cod_disciplina
    LEFT JOIN t p ON p.mat_id = a.mat_id AND p.cod_disciplina = q.cod_requisito
    WHERE c.ativa GROUP BY ALL
)
SELECT c.cod_disciplina,
       count(*) FILTER (WHERE mat_id IS NOT NULL AND NOT coalesce(ok, false) AND falta = 0) AS n_aptos,
       count(*) FILTER (WHERE NOT ok AND falta = 0) AS n_repetentes,
       count(*) FILTER (WHERE NOT coalesce(ok, false) AND falta = 1) AS n_falta_um
FROM course_catalog c LEFT JOIN each USING (cod_disciplina) WHERE c.ativa GROUP BY ALL
