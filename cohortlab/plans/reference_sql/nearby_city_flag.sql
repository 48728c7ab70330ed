SELECT mat_id, coalesce(cidade_nascimento, 'JOAO MONLEVADE') AS cidade_nascimento,
       CASE WHEN cidade_nascimento IN ('JOAO MONLEVADE', 'ITABIRA', 'BELA VISTA DE MINAS', 'SAO GONCALO DO RIO ABAIXO',
            'RIO PIRACICABA', 'ALVINOPOLIS', 'BARAO DE COCAIS', 'SAO DOMINGOS DO PRATANOVA ERA', 'SANTA BARBARA')
            THEN 1 ELSE 0 END AS regiao_proxima
FROM student_register
