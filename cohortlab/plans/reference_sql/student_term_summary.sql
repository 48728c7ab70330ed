SELECT mat_id, o AS periodo_que_fez_a_disciplina, periodo_que_cursou, online, n_rows AS n_tentativas,
       CASE WHEN any_outcome THEN ap END AS qnt_de_disciplinas_ap_no_periodo,
       CASE WHEN any_outcome THEN rp END AS qnt_de_disciplinas_rp_no_periodo,
       CASE WHEN any_outcome THEN tr END AS qnt_de_disciplinas_tr_no_periodo,
       CASE WHEN any_outcome THEN ca END AS qnt_de_disciplinas_ca_no_periodo,
       CASE WHEN any_dep THEN decea END AS qnt_departamento_decea,
       CASE WHEN any_dep THEN decsi END AS qnt_departamento_decsi,
       CASE WHEN any_dep THEN deelt END AS qnt_departamento_deelt,
       CASE WHEN any_dep THEN deenp END AS qnt_departamento_deenp,
       CASE WHEN any_kind THEN obr END AS qnt_carater_obrigatoria,
       CASE WHEN any_kind THEN fac END AS qnt_carater_facultativa,
       CASE WHEN any_kind THEN ele END AS qnt_carater_eletiva,
       smax AS coeficiente_semestral, coeficiente_acumulado
FROM feature_terms
