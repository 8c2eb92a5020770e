-- Confusion metrics when scores at or above the run's (100 - T) percentile are positive.
WITH s AS (SELECT DISTINCT run_id, patent_id, y, score, label_pct FROM prediction_log
           WHERE score IS NOT NULL AND NOT isnan(score)),
t AS (SELECT run_id, max(label_pct) AS label_pct, count(*) AS n, sum(y) AS n_pos,
             CASE max(label_pct) WHEN 5 THEN quantile_cont(score, 0.95) WHEN 10 THEN quantile_cont(score, 0.90)
                                 WHEN 15 THEN quantile_cont(score, 0.85) WHEN 20 THEN quantile_cont(score, 0.80) END
               AS threshold
      FROM s GROUP BY run_id),
c AS (SELECT t.run_id, t.label_pct, t.threshold, t.n, t.n_pos,
             sum(CASE WHEN s.score >= t.threshold THEN 1 ELSE 0 END) AS m,
             sum(CASE WHEN s.score >= t.threshold AND s.y = 1 THEN 1 ELSE 0 END) AS tp
      FROM t JOIN s USING (run_id) GROUP BY ALL),
m AS (SELECT *, m - tp AS fp, n_pos - tp AS fn, n - m - (n_pos - tp) AS tn,
             CASE WHEN m > 0 THEN tp / m ELSE 0 END AS precision,
             CASE WHEN n_pos > 0 THEN tp / n_pos ELSE 0 END AS recall FROM c)
SELECT run_id, label_pct, threshold, n, (tp + tn) / n AS accuracy, CAST(tp AS BIGINT) AS tp,
       CAST(fp AS BIGINT) AS fp, CAST(fn AS BIGINT) AS fn, CAST(tn AS BIGINT) AS tn, precision, recall,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS f1,
       ((tp + 0.5) * (tn + 0.5)) / ((fp + 0.5) * (fn + 0.5)) AS dor
FROM m
