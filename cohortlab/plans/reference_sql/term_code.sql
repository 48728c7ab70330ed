SELECT 'tentativa' AS fonte, attempt_id AS id, ano, semestre,
       CAST(CAST(ano AS VARCHAR) || '.' || CAST(semestre AS VARCHAR) AS DOUBLE) AS codigo
FROM course_attempts
UNION ALL
SELECT 'admissao', mat_id, ano_de_admissao, semestre_de_admissao,
       CAST(CAST(ano_de_admissao AS VARCHAR) || '.' || CAST(semestre_de_admissao AS VARCHAR) AS DOUBLE)
FROM student_register
