-- Recorded final prediction, each persona's prediction in the last recorded round, and the termination indicators.
WITH t AS (
  SELECT DISTINCT ON (trace_id) trace_id, rounds[len(rounds)] AS last_round, final_prediction,
         termination_round, termination_reason
  FROM debate_trace WHERE termination_round IS NOT NULL)
SELECT trace_id, final_prediction,
       list_filter(last_round, lambda x: x.agent = 'Technology')[1].prediction AS final_pred_technology,
       list_filter(last_round, lambda x: x.agent = 'Application')[1].prediction AS final_pred_application,
       list_filter(last_round, lambda x: x.agent = 'User')[1].prediction AS final_pred_user,
       list_filter(last_round, lambda x: x.agent = 'Ecosystem')[1].prediction AS final_pred_ecosystem,
       list_filter(last_round, lambda x: x.agent = 'BusinessModel')[1].prediction AS final_pred_businessmodel,
       termination_round AS total_rounds,
       CASE WHEN termination_reason = 'unanimous' THEN 1 ELSE 0 END AS term_unanimous,
       CASE WHEN termination_reason = 'unanimous' THEN 0 ELSE 1 END AS term_extended_debate
FROM t
