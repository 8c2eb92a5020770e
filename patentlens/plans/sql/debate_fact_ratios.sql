-- Validator fact-based verdicts summed over pro (prediction 1) and anti (prediction 0) turns, divided by the recorded rounds.
WITH t AS (
  SELECT DISTINCT ON (trace_id) trace_id, rounds, validations, coalesce(len(rounds), 0) AS n_rounds
  FROM debate_trace WHERE termination_round IS NOT NULL),
p AS (
  SELECT trace_id, n_rounds,
         list_transform(range(1, n_rounds + 1), lambda k: coalesce(list_sum(list_transform(
             list_filter(rounds[k], lambda x: x.prediction = 1),
             lambda x: coalesce(list_filter(validations[k], lambda v: v.agent = x.agent)[1].fact_based, 0))), 0))
           AS phi_pro,
         list_transform(range(1, n_rounds + 1), lambda k: coalesce(list_sum(list_transform(
             list_filter(rounds[k], lambda x: x.prediction = 0),
             lambda x: coalesce(list_filter(validations[k], lambda v: v.agent = x.agent)[1].fact_based, 0))), 0))
           AS phi_anti
  FROM t)
SELECT trace_id,
       CASE WHEN n_rounds > 0 THEN coalesce(list_sum(phi_pro), 0) / n_rounds END AS fact_ratio_pro,
       CASE WHEN n_rounds > 0 THEN coalesce(list_sum(phi_anti), 0) / n_rounds END AS fact_ratio_anti
FROM p
