-- Stopping round (first round 1..5 where four turns agree, else 5 when recorded), reason, final prediction and confidence, compared with the recorded fields.
WITH t AS (
  SELECT DISTINCT ON (trace_id) trace_id, rounds, len(rounds) AS n_rounds,
         termination_round, termination_reason, final_prediction AS recorded_prediction
  FROM debate_trace),
f AS (
  SELECT *, list_min(list_filter(range(1, least(n_rounds - 1, 5) + 1),
              lambda k: len(list_filter(rounds[k + 1], lambda x: x.prediction = 1)) >= 4
                     OR len(list_filter(rounds[k + 1], lambda x: x.prediction = 0)) >= 4)) AS first_stop
  FROM t),
s AS (
  SELECT *, CASE WHEN first_stop IS NOT NULL THEN first_stop WHEN n_rounds >= 6 THEN 5 END AS stop_round
  FROM f),
d AS (
  SELECT *, CASE WHEN first_stop = 1 THEN 'unanimous' WHEN first_stop BETWEEN 2 AND 4 THEN 'consensus_mid'
                 WHEN first_stop = 5 THEN 'consensus_late' WHEN stop_round = 5 THEN 'forced_majority' END AS stop_reason,
            coalesce(len(rounds[stop_round + 1]), 0) AS n_turns,
            coalesce(len(list_filter(rounds[stop_round + 1], lambda x: x.prediction = 1)), 0) AS ones,
            coalesce(len(list_filter(rounds[stop_round + 1], lambda x: x.prediction = 0)), 0) AS zeros
  FROM s),
p AS (
  SELECT *, CASE WHEN stop_round IS NULL THEN NULL WHEN ones * 2 > n_turns THEN 1 WHEN zeros * 2 > n_turns THEN 0 END
              AS final_pred
  FROM d)
SELECT trace_id, CAST(stop_round AS INTEGER) AS stop_round, stop_reason, CAST(final_pred AS INTEGER) AS final_prediction,
       list_avg(list_transform(list_filter(rounds[stop_round + 1],
                                           lambda x: x.prediction = final_pred AND x.confidence_for IS NOT NULL),
                               lambda x: x.confidence_for)) AS final_confidence,
       (stop_round IS NOT DISTINCT FROM termination_round AND stop_reason IS NOT DISTINCT FROM termination_reason
        AND final_pred IS NOT DISTINCT FROM recorded_prediction) AS matches
FROM p
