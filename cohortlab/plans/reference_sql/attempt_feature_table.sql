SELECT r.attempt_id, r.mat_id, r.cod_disciplina, r.cod_departamento, r.carater, r.situacao, r.media_final,
       r.periodo_que_entrou, r.periodo_que_cursou, r.tag_online, r.periodo_que_fez_a_disciplina, r.situacao_agrupada,
       CASE WHEN r.situacao IN ('CANCELADO', 'TRANCADO') THEN NULL ELSE r.media_final - 6.0 END AS diff_nota,
       CASE WHEN r.exame_especial IS NULL THEN 0 ELSE 1 END AS exame_especial,
       CASE WHEN t.any_outcome THEN t.ap END AS qnt_de_disciplinas_ap_no_periodo,
       CASE WHEN t.any_outcome THEN t.rp END AS qnt_de_disciplinas_rp_no_periodo,
       CASE WHEN t.any_outcome THEN t.tr END AS qnt_de_disciplinas_tr_no_periodo,
       CASE WHEN t.any_outcome THEN t.ca END AS qnt_de_disciplinas_ca_no_periodo,
       CASE WHEN t.any_dep THEN t.decea END AS qnt_departamento_decea,
       CASE WHEN t.any_dep THEN t.decsi END AS qnt_departamento_decsi,
       CASE WHEN t.any_dep THEN t.deelt END AS qnt_departamento_deelt,
       CASE WHEN t.any_dep THEN t.deenp END AS qnt_departamento_deenp,
       CASE WHEN t.any_kind THEN t.obr END AS qnt_carater_obrigatoria,
       CASE WHEN t.any_kind THEN t.fac END AS qnt_carater_facultativa,
       CASE WHEN t.any_kind THEN t.ele END AS qnt_carater_eletiva,
       CASE WHEN r.media_final = 0 THEN 0.0 ELSE t.mean END AS coeficiente_semestral,
       t.coeficiente_acumulado
FROM feature_rows r JOIN feature_terms t ON r.mat_id = t.mat_id AND r.periodo_que_fez_a_disciplina = t.o
