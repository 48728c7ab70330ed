SELECT r.cod_curso, CASE WHEN r.ano_de_admissao < 2011 THEN 'before_enem' ELSE 'after_enem' END AS coorte,
       count(*) AS n_alunos, avg(f.coeficiente_final) AS media, min(f.coeficiente_final) AS minimo,
       max(f.coeficiente_final) AS maximo
FROM final_scores f JOIN current_register r ON f.mat_id = r.mat_id
WHERE f.coeficiente_final IS NOT NULL
GROUP BY ALL
