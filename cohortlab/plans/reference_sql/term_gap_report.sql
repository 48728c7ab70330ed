-- Per accepted student: folded terms attended, first and last, and the
-- regular semesters skipped between consecutive attended terms (special
-- terms 3 and 4 sit in the slot of semester 2 of their year).
WITH t AS (
    SELECT DISTINCT mat_id, ano,
           CASE WHEN (ano = 2011 AND semestre = 3) OR (ano = 2014 AND semestre = 3)
                OR (ano = 2018 AND semestre = 4) OR (ano = 2019 AND semestre = 4) OR (ano = 2020 AND semestre = 3)
                THEN 2 ELSE semestre END AS sem
    FROM current_attempts
    WHERE mat_id IN (SELECT mat_id FROM current_register)
), g AS (
    SELECT *, ano * 2 + least(sem, 2) - 1 AS idx,
           CAST(CAST(ano AS VARCHAR) || '.' || CAST(sem AS VARCHAR) AS DOUBLE) AS code
    FROM t
), l AS (
    SELECT *, COALESCE(greatest(idx - lag(idx) OVER (PARTITION BY mat_id ORDER BY ano, sem) - 1, 0), 0) AS gap
    FROM g
)
SELECT mat_id, count(*) AS n_periodos, min(code) AS primeiro_periodo, max(code) AS ultimo_periodo,
       count(*) FILTER (WHERE gap > 0) AS n_interrupcoes, sum(gap) AS semestres_sem_matricula,
       max(gap) AS maior_interrupcao
FROM l GROUP BY mat_id
