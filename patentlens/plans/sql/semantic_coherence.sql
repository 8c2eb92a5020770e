-- Mean cosine similarity over pairs of reason vectors in the last recorded round (zero, null or unequal-length pairs skipped).
WITH t AS (
  SELECT DISTINCT ON (trace_id) trace_id,
         list_transform(rounds[len(rounds)], lambda x: CAST(x.reason_vec AS DOUBLE[])) AS vecs
  FROM debate_trace WHERE termination_round IS NOT NULL),
p AS (
  SELECT trace_id, flatten(list_transform(range(1, len(vecs)), lambda i: list_transform(range(i + 1, len(vecs) + 1),
           lambda j: CASE WHEN vecs[i] IS NOT NULL AND vecs[j] IS NOT NULL AND len(vecs[i]) = len(vecs[j])
                           AND list_sum(list_transform(vecs[i], lambda a: a * a)) > 0
                           AND list_sum(list_transform(vecs[j], lambda b: b * b)) > 0
                     THEN list_sum(list_transform(range(1, len(vecs[i]) + 1), lambda k: vecs[i][k] * vecs[j][k]))
                          / (sqrt(list_sum(list_transform(vecs[i], lambda a: a * a)))
                             * sqrt(list_sum(list_transform(vecs[j], lambda b: b * b)))) END))) AS cosines
  FROM t)
SELECT trace_id, list_avg(list_filter(cosines, lambda c: c IS NOT NULL AND NOT isnan(c))) AS semantic_coherence FROM p
