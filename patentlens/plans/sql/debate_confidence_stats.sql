-- Mean and population variance of confidence_for over all turns of pro (prediction 1) and anti (prediction 0) personas.
WITH t AS (
  SELECT DISTINCT ON (trace_id) trace_id, flatten(list_filter(rounds, lambda r: r IS NOT NULL)) AS turns
  FROM debate_trace WHERE termination_round IS NOT NULL),
v AS (
  SELECT trace_id,
         list_transform(list_filter(turns, lambda x: x.prediction = 1 AND x.confidence_for IS NOT NULL),
                        lambda x: x.confidence_for) AS pro_c,
         list_transform(list_filter(turns, lambda x: x.prediction = 0 AND x.confidence_for IS NOT NULL),
                        lambda x: x.confidence_for) AS anti_c
  FROM t)
SELECT trace_id,
       coalesce(list_avg(pro_c), 0.0) AS mean_conf_pro, coalesce(list_avg(anti_c), 0.0) AS mean_conf_anti,
       CASE WHEN len(pro_c) > 1 THEN list_var_pop(pro_c) ELSE 0.0 END AS var_conf_pro,
       CASE WHEN len(anti_c) > 1 THEN list_var_pop(anti_c) ELSE 0.0 END AS var_conf_anti
FROM v
