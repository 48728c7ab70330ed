WITH k AS (SELECT * FROM attempt_terms WHERE mat_id IS NOT NULL AND periodo_que_fez_a_disciplina IS NOT NULL),
ap AS (SELECT mat_id, periodo_que_fez_a_disciplina AS o, count(cod_disciplina) AS n FROM k WHERE situacao_agrupada = 'APROVADO' GROUP BY ALL),
rp AS (SELECT mat_id, periodo_que_fez_a_disciplina AS o, count(cod_disciplina) AS n FROM k WHERE situacao_agrupada = 'REPROVADO' GROUP BY ALL),
tr AS (SELECT mat_id, periodo_que_fez_a_disciplina AS o, count(cod_disciplina) AS n FROM k WHERE situacao_agrupada = 'TRANCADO' GROUP BY ALL),
ca AS (SELECT mat_id, periodo_que_fez_a_disciplina AS o, count(cod_disciplina) AS n FROM k WHERE situacao_agrupada = 'CANCELADO' GROUP BY ALL),
keys AS (SELECT mat_id, o FROM ap UNION SELECT mat_id, o FROM rp UNION SELECT mat_id, o FROM tr UNION SELECT mat_id, o FROM ca),
counts AS (
    SELECT keys.mat_id, keys.o, coalesce(ap.n, 0) AS ap, coalesce(rp.n, 0) AS rp, coalesce(tr.n, 0) AS tr, coalesce(ca.n, 0) AS ca
    FROM keys LEFT JOIN ap USING (mat_id, o) LEFT JOIN rp USING (mat_id, o) LEFT JOIN tr USING (mat_id, o)
              LEFT JOIN ca USING (mat_id, o)
)
SELECT a.attempt_id, a.lancado_em, a.mat_id, a.periodo_que_fez_a_disciplina, a.situacao_agrupada,
       c.ap AS qnt_de_disciplinas_ap_no_periodo, c.rp AS qnt_de_disciplinas_rp_no_periodo,
       c.tr AS qnt_de_disciplinas_tr_no_periodo, c.ca AS qnt_de_disciplinas_ca_no_periodo
FROM attempt_terms a LEFT JOIN counts c ON a.mat_id = c.mat_id AND a.periodo_que_fez_a_disciplina = c.o
