-- Students whose registered status or number of terms disagrees with the feed or the attempts.
WITH t AS (
    SELECT mat_id, count(DISTINCT periodo_que_cursou) AS n FROM feature_rows GROUP BY mat_id
), j AS (
    SELECT r.mat_id, r.descricao_situacao_aluno AS a, s.situacao_atual AS b, r.max_n_periodos AS p,
           CAST(coalesce(t.n, 0) AS INTEGER) AS q
    FROM current_register r LEFT JOIN current_status s ON s.mat_id = r.mat_id LEFT JOIN t ON t.mat_id = r.mat_id
)
SELECT mat_id, a AS situacao_registro, b AS situacao_eventos, coalesce(a <> b, false) AS situacao_diverge,
       p AS periodos_registro, q AS periodos_historico, coalesce(p <> q, false) AS periodos_diverge
FROM j WHERE a <> b OR p <> q
