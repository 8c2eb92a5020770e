-- AUROC from average ranks and step-wise average precision per run.
WITH s AS (SELECT DISTINCT run_id, patent_id, y, score FROM prediction_log
           WHERE score IS NOT NULL AND NOT isnan(score)),
r AS (SELECT run_id, y, rank() OVER (PARTITION BY run_id ORDER BY score)
                        + (count(*) OVER (PARTITION BY run_id, score) - 1) / 2.0 AS ar FROM s),
a AS (SELECT run_id, count(*) AS n, sum(y) AS n_pos, sum(CASE WHEN y = 1 THEN ar ELSE 0 END) AS sr
      FROM r GROUP BY run_id),
h AS (SELECT run_id, score, count(*) AS cnt, sum(y) AS pos FROM s GROUP BY run_id, score),
c AS (SELECT run_id, pos, sum(pos) OVER w AS cp, sum(cnt) OVER w AS cc FROM h
      WINDOW w AS (PARTITION BY run_id ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
ap AS (SELECT run_id, sum(pos * cp / cc) AS aps FROM c GROUP BY run_id)
SELECT a.run_id, a.n, CAST(a.n_pos AS BIGINT) AS n_pos,
       CASE WHEN a.n_pos > 0 AND a.n_pos < a.n
            THEN (a.sr - a.n_pos * (a.n_pos + 1) / 2.0) / (a.n_pos * (a.n - a.n_pos)) END AS auroc,
       CASE WHEN a.n_pos > 0 AND a.n_pos < a.n THEN ap.aps / a.n_pos END AS auprc
FROM a JOIN ap USING (run_id)
