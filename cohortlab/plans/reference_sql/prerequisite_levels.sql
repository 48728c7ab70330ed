-- Every chain of different courses is followed; a cycle's courses share a level.
WITH RECURSIVE p AS (
    SELECT DISTINCT cod_disciplina AS c, cod_requisito AS r FROM course_prerequisites
), reach AS (
    SELECT c, r FROM p UNION SELECT reach.c, p.r FROM reach JOIN p ON reach.r = p.c
), codes AS (
    SELECT cod_disciplina AS c FROM course_catalog UNION SELECT c FROM p UNION SELECT r FROM p
), units AS (
    SELECT c, coalesce((SELECT min(a.r) FROM reach a JOIN reach b ON a.c = b.r AND a.r = b.c WHERE a.c = codes.c), c) AS u,
           EXISTS (SELECT 1 FROM reach a WHERE a.c = codes.c AND a.r = codes.c) AS em_ciclo
    FROM codes
), edges AS (
    SELECT DISTINCT a.u AS u, b.u AS v FROM p JOIN units a ON a.c = p.c JOIN units b ON b.c = p.r WHERE a.u <> b.u
), paths AS (
    SELECT u, v, 1 AS n FROM edges UNION SELECT paths.u, edges.v, n + 1 FROM paths JOIN edges ON paths.v = edges.u
)
SELECT c AS cod_disciplina, CAST(1 + coalesce((SELECT max(n) FROM paths WHERE paths.u = units.u), 0) AS INT) AS periodo_minimo,
       em_ciclo, c IN (SELECT cod_disciplina FROM course_catalog) AS no_catalogo
FROM units
