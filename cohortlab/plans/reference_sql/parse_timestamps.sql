WITH p AS (
    SELECT mat_id, data_nascimento,
           CASE WHEN data_nascimento IS NULL OR trim(data_nascimento, E' \t\n\r') = '' THEN NULL
                ELSE coalesce(
                    CASE WHEN regexp_full_match(data_nascimento, '\d{4}-\d{2}-\d{2}')
                         THEN try_strptime(data_nascimento, '%Y-%m-%d') END,
                    CASE WHEN regexp_full_match(data_nascimento, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                         THEN try_strptime(data_nascimento, '%Y-%m-%d %H:%M:%S') END,
                    CASE WHEN regexp_full_match(data_nascimento, '\d{2}/\d{2}/\d{4}')
                         THEN try_strptime(data_nascimento, '%m/%d/%Y') END)
           END AS nascimento
    FROM student_register
)
SELECT mat_id, data_nascimento, nascimento,
       data_nascimento IS NULL OR trim(data_nascimento, E' \t\n\r') = '' OR nascimento IS NOT NULL AS data_valida
FROM p
