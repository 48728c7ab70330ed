WITH scored AS (
    SELECT f.mat_id, r.cod_curso, r.ano_de_admissao, f.coeficiente_final
    FROM final_scores f JOIN current_register r ON f.mat_id = r.mat_id WHERE f.coeficiente_final IS NOT NULL
)
SELECT mat_id, cod_curso, ano_de_admissao, coeficiente_final,
       CAST(rank() OVER (PARTITION BY cod_curso, ano_de_admissao ORDER BY round(coeficiente_final, 9) DESC) AS INTEGER) AS posicao,
       count(*) OVER (PARTITION BY cod_curso, ano_de_admissao) AS n_coorte
FROM scored
