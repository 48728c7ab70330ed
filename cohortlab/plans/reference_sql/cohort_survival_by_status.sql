-- Per admission cohort and year k after admission: statuses of its students
-- on 1 January of admission year + k, each the status of the latest event
-- (by effective time, arrival time, event id) in effect by then.  k runs from
-- 1 to the year of the latest effective event.
WITH e AS (
    SELECT event_id, mat_id, UPPER(regexp_replace(situacao_nova, '^\s+|\s+$', '', 'g')) AS situacao,
           vigente_desde, recebido_em
    FROM (SELECT DISTINCT ON (event_id) * FROM status_events)
), h AS (
    SELECT year(max(vigente_desde)) AS last_year FROM status_events
), s AS (
    SELECT mat_id, cod_curso, ano_de_admissao FROM current_register
), grid AS (
    SELECT s.*, unnest(range(1, h.last_year - s.ano_de_admissao + 1)) AS k FROM s, h
), at_k AS (
    SELECT g.cod_curso, g.ano_de_admissao, g.k, g.mat_id, e.situacao,
           row_number() OVER (PARTITION BY g.mat_id, g.k
                              ORDER BY e.vigente_desde DESC, e.recebido_em DESC, e.event_id DESC) AS rn
    FROM grid g JOIN e
      ON e.mat_id = g.mat_id AND e.vigente_desde <= make_timestamp(CAST(g.ano_de_admissao + g.k AS BIGINT), 1, 1, 0, 0, 0)
), cnt AS (
    SELECT cod_curso, ano_de_admissao, k,
           count(*) FILTER (WHERE situacao = 'ATIVO') AS n_ativos,
           count(*) FILTER (WHERE situacao = 'TRANCADO') AS n_trancados,
           count(*) FILTER (WHERE situacao = 'FORMADO') AS n_formados,
           count(*) FILTER (WHERE situacao IN ('DESISTENTE', 'DESLIGADO', 'TRANSFERIDO')) AS n_evadidos,
           count(*) AS n
    FROM at_k WHERE rn = 1 GROUP BY cod_curso, ano_de_admissao, k
), sizes AS (
    SELECT cod_curso, ano_de_admissao, count(*) AS n_alunos FROM s GROUP BY cod_curso, ano_de_admissao
), cgrid AS (
    SELECT sizes.*, unnest(range(1, h.last_year - sizes.ano_de_admissao + 1)) AS k FROM sizes, h
)
SELECT c.cod_curso, c.ano_de_admissao, c.k AS anos_desde_admissao, c.n_alunos,
       coalesce(n_ativos, 0) AS n_ativos, coalesce(n_trancados, 0) AS n_trancados,
       coalesce(n_formados, 0) AS n_formados, coalesce(n_evadidos, 0) AS n_evadidos,
       coalesce(n, 0) - coalesce(n_ativos, 0) - coalesce(n_trancados, 0) - coalesce(n_formados, 0)
           - coalesce(n_evadidos, 0) AS n_outros,
       c.n_alunos - coalesce(n, 0) AS n_sem_status,
       coalesce(n_ativos, 0) / c.n_alunos AS taxa_ativos,
       coalesce(n_formados, 0) / c.n_alunos AS taxa_formados,
       coalesce(n_evadidos, 0) / c.n_alunos AS taxa_evadidos
FROM cgrid c LEFT JOIN cnt ON c.cod_curso = cnt.cod_curso AND c.ano_de_admissao = cnt.ano_de_admissao AND c.k = cnt.k
