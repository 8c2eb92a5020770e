-- Support and attack counts of rounds 1..R-1 (cross vs same persona) and the support gap by the target's previous prediction, per round.
WITH t AS (
  SELECT DISTINCT ON (trace_id) trace_id, rounds, coalesce(len(rounds), 0) AS n_rounds
  FROM debate_trace WHERE termination_round IS NOT NULL),
a AS (
  SELECT trace_id, n_rounds - 1 AS d,
         flatten(list_transform(range(2, n_rounds + 1), lambda k: flatten(list_transform(rounds[k],
           lambda t: list_transform(t.actions, lambda x: {'actor': t.agent, 'target': x.target_agent,
                                                          'act': lower(x.action),
                                                          'prev': list_filter(rounds[k - 1],
                                                                              lambda p: p.agent = x.target_agent)[1].prediction})))))
           AS acts
  FROM t),
c AS (
  SELECT trace_id, d,
         coalesce(len(list_filter(acts, lambda x: x.act = 'support' AND x.actor <> x.target)), 0) AS cs,
         coalesce(len(list_filter(acts, lambda x: x.act = 'attack' AND x.actor <> x.target)), 0) AS ca,
         coalesce(len(list_filter(acts, lambda x: x.act = 'support' AND x.actor = x.target)), 0) AS ss,
         coalesce(len(list_filter(acts, lambda x: x.act = 'attack' AND x.actor = x.target)), 0) AS sa,
         coalesce(len(list_filter(acts, lambda x: x.act = 'support' AND x.prev = 1)), 0) AS rp,
         coalesce(len(list_filter(acts, lambda x: x.act = 'support' AND x.prev = 0)), 0) AS rn
  FROM a)
SELECT trace_id,
       CASE WHEN d > 0 THEN cs / d ELSE 0.0 END AS cross_domain_support,
       CASE WHEN d > 0 THEN ca / d ELSE 0.0 END AS cross_domain_attack,
       CASE WHEN d > 0 THEN ss / d ELSE 0.0 END AS same_domain_support,
       CASE WHEN d > 0 THEN sa / d ELSE 0.0 END AS same_domain_attack,
       CASE WHEN d > 0 THEN (rp - rn) / d ELSE 0.0 END AS acceptability_gap
FROM c
