-- Confusion metrics of the top m rows per run (score desc, patent_id asc).
WITH s AS (SELECT DISTINCT run_id, patent_id, y, score FROM prediction_log
           WHERE score IS NOT NULL AND NOT isnan(score)),
n AS (SELECT run_id, count(*) AS n, sum(y) AS n_pos FROM s GROUP BY run_id),
k AS (SELECT run_id, n, n_pos, k, greatest(1, CAST(ceil(n * k / 100.0) AS BIGINT)) AS m FROM n CROSS JOIN (VALUES (5), (10), (15), (20)) t(k)),
o AS (SELECT run_id, y, row_number() OVER (PARTITION BY run_id ORDER BY score DESC, patent_id) AS rn FROM s),
c AS (SELECT k.run_id, k.k, k.n, k.m, k.n_pos, sum(CASE WHEN o.rn <= k.m AND o.y = 1 THEN 1 ELSE 0 END) AS tp
      FROM k JOIN o USING (run_id) GROUP BY ALL),
m AS (SELECT *, m - tp AS fp, n_pos - tp AS fn, n - m - (n_pos - tp) AS tn,
             CASE WHEN m > 0 THEN tp / m ELSE 0 END AS precision,
             CASE WHEN n_pos > 0 THEN tp / n_pos ELSE 0 END AS recall FROM c)
SELECT run_id, k AS t_pct, n, m, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp, CAST(fn AS BIGINT) AS fn,
       CAST(tn AS BIGINT) AS tn, precision, recall,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS f1,
       ((tp + 0.5) * (tn + 0.5)) / ((fp + 0.5) * (fn + 0.5)) AS dor
FROM m
