WITH bands AS (
    SELECT cod_disciplina, CAST(floor(media_final) AS INTEGER) AS faixa, count(*) AS n
    FROM current_attempts WHERE cod_disciplina IS NOT NULL AND media_final IS NOT NULL GROUP BY ALL
), totals AS (SELECT cod_disciplina, sum(n) AS total FROM bands GROUP BY cod_disciplina)
SELECT b.cod_disciplina, b.faixa, b.n, b.n * 100.0 / t.total AS pct
FROM bands b JOIN totals t USING (cod_disciplina)
