WITH adm AS (
    SELECT mat_id, min(ano_de_admissao) AS y, min(semestre_de_admissao) AS s
    FROM (SELECT DISTINCT mat_id, ano_de_admissao, semestre_de_admissao FROM student_register
          WHERE ano_de_admissao IS NOT NULL AND semestre_de_admissao IS NOT NULL)
    GROUP BY mat_id HAVING count(*) = 1
), p AS (SELECT DISTINCT ON (attempt_id, lancado_em) * FROM course_attempts), r AS (
    SELECT p.attempt_id, p.lancado_em, p.mat_id, p.ano, p.semestre,
           CASE WHEN p.ano IS NULL OR p.semestre IS NULL THEN 'termo_nulo'
                WHEN p.semestre NOT BETWEEN 1 AND 4 THEN 'semestre_invalido'
                WHEN adm.y IS NOT NULL AND (p.ano < adm.y OR (p.ano = adm.y AND p.semestre < adm.s)) THEN 'antes_da_admissao'
           END AS motivo
    FROM p LEFT JOIN adm ON p.mat_id = adm.mat_id
)
SELECT * FROM r WHERE motivo IS NOT NULL
