-- Seed-paired AUROC and DOR gain of each enriched configuration over BIBLIO in the threshold sweep.
WITH s AS (SELECT DISTINCT run_id, patent_id, y, score FROM prediction_log
           WHERE experiment = 'threshold_sweep' AND score IS NOT NULL AND NOT isnan(score)),
attrs AS (SELECT run_id, any_value(label_pct) AS label_pct, any_value(config) AS config,
                 any_value(model) AS model, any_value(seed) AS seed
          FROM prediction_log WHERE experiment = 'threshold_sweep' GROUP BY run_id),
r AS (SELECT run_id, y, rank() OVER (PARTITION BY run_id ORDER BY score)
                        + (count(*) OVER (PARTITION BY run_id, score) - 1) / 2.0 AS ar FROM s),
a AS (SELECT run_id, count(*) AS n, sum(y) AS n_pos, sum(CASE WHEN y = 1 THEN ar ELSE 0 END) AS sr
      FROM r GROUP BY run_id),
auc AS (SELECT run_id, CASE WHEN n_pos > 0 AND n_pos < n
                            THEN (sr - n_pos * (n_pos + 1) / 2.0) / (n_pos * (n - n_pos)) END AS auroc FROM a),
t AS (SELECT s.run_id, count(*) AS n, sum(s.y) AS n_pos,
             CASE max(attrs.label_pct) WHEN 5 THEN quantile_cont(s.score, 0.95) WHEN 10 THEN quantile_cont(s.score, 0.90)
                  WHEN 15 THEN quantile_cont(s.score, 0.85) WHEN 20 THEN quantile_cont(s.score, 0.80) END AS threshold
      FROM s JOIN attrs USING (run_id) GROUP BY s.run_id),
c AS (SELECT t.run_id, t.n, t.n_pos,
             sum(CASE WHEN s.score >= t.threshold THEN 1 ELSE 0 END) AS m,
             sum(CASE WHEN s.score >= t.threshold AND s.y = 1 THEN 1 ELSE 0 END) AS tp
      FROM t JOIN s USING (run_id) GROUP BY ALL),
dor AS (SELECT run_id, ((tp + 0.5) * (n - m - (n_pos - tp) + 0.5)) / ((m - tp + 0.5) * (n_pos - tp + 0.5)) AS dor
        FROM c),
long AS (SELECT attrs.*, 'auroc' AS metric, auroc AS value FROM attrs JOIN auc USING (run_id)
         UNION ALL
         SELECT attrs.*, 'dor' AS metric, dor AS value FROM attrs JOIN dor USING (run_id)),
pairs AS (SELECT tr.label_pct, tr.model, tr.config, tr.metric, tr.value - b.value AS delta
          FROM long tr JOIN long b
            ON tr.label_pct = b.label_pct AND tr.model = b.model AND tr.seed = b.seed AND tr.metric = b.metric
          WHERE tr.config <> 'BIBLIO' AND b.config = 'BIBLIO' AND tr.value IS NOT NULL AND b.value IS NOT NULL)
SELECT CAST(label_pct AS INTEGER) AS label_pct, model, config, metric, avg(delta) AS delta_mean,
       stddev_pop(delta) AS delta_std, count(*) FILTER (WHERE delta > 0) AS wins, count(*) AS n
FROM pairs GROUP BY ALL
