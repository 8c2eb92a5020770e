-- Per experiment: runs, rows, label rate, seeds, patents, configs, models and runs without a usable score.
WITH d AS (
  SELECT DISTINCT ON (run_id, patent_id) run_id, patent_id, experiment, seed, config, model, y,
         CASE WHEN isnan(score) THEN NULL ELSE score END AS score
  FROM prediction_log),
bad AS (
  SELECT experiment, count(*) FILTER (WHERE n_ok = 0) AS bad_runs
  FROM (SELECT experiment, run_id, count(score) AS n_ok FROM d GROUP BY experiment, run_id)
  GROUP BY experiment)
SELECT d.experiment, count(DISTINCT run_id) AS n_runs, count(*) AS n_rows, avg(y) AS label_rate,
       count(DISTINCT seed) AS n_seeds, list_sort(list_distinct(list(seed))) AS seeds,
       count(DISTINCT patent_id) AS n_patents, count(DISTINCT config) AS n_configs,
       count(DISTINCT model) AS n_models, max(bad.bad_runs) AS bad_runs
FROM d JOIN bad ON bad.experiment = d.experiment
GROUP BY d.experiment
