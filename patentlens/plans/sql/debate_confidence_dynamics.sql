-- Change of the pro/anti confidence gap and of mean binary entropy from round 0 to the last recorded round.
WITH t AS (
  SELECT DISTINCT ON (trace_id) trace_id, rounds[1] AS first_round, rounds[len(rounds)] AS last_round
  FROM debate_trace WHERE termination_round IS NOT NULL),
g AS (
  SELECT trace_id,
         abs(coalesce(list_avg(list_transform(list_filter(first_round, lambda x: x.prediction = 1), lambda x: x.confidence_for)), 0)
             - coalesce(list_avg(list_transform(list_filter(first_round, lambda x: x.prediction = 0), lambda x: x.confidence_for)), 0))
           AS gap_first,
         abs(coalesce(list_avg(list_transform(list_filter(last_round, lambda x: x.prediction = 1), lambda x: x.confidence_for)), 0)
             - coalesce(list_avg(list_transform(list_filter(last_round, lambda x: x.prediction = 0), lambda x: x.confidence_for)), 0))
           AS gap_last,
         list_avg(list_transform(first_round, lambda x: CASE
             WHEN x.confidence_for IS NULL OR x.confidence_for < 0 OR x.confidence_for > 1 THEN NULL
             WHEN x.confidence_for = 0 OR x.confidence_for = 1 THEN 0.0
             ELSE -x.confidence_for * log2(x.confidence_for) - (1 - x.confidence_for) * log2(1 - x.confidence_for) END))
           AS h_first,
         list_avg(list_transform(last_round, lambda x: CASE
             WHEN x.confidence_for IS NULL OR x.confidence_for < 0 OR x.confidence_for > 1 THEN NULL
             WHEN x.confidence_for = 0 OR x.confidence_for = 1 THEN 0.0
             ELSE -x.confidence_for * log2(x.confidence_for) - (1 - x.confidence_for) * log2(1 - x.confidence_for) END))
           AS h_last
  FROM t)
SELECT trace_id, gap_first - gap_last AS conf_gap_change, h_last AS h_final, h_first - h_last AS delta_h FROM g
