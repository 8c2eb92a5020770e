-- Borda ranking of debate variables: mean of each signal, minimum ranks (step ascending with nulls last), rank of the rank sum.
WITH v AS (SELECT variable, signal, CASE WHEN isnan(value) THEN NULL ELSE value END AS value FROM selection_signal),
w AS (SELECT variable,
             avg(value) FILTER (WHERE signal = 'perm_importance') AS perm,
             avg(value) FILTER (WHERE signal = 'shap_abs') AS shap,
             avg(value) FILTER (WHERE signal = 'forward_uplift') AS uplift,
             avg(value) FILTER (WHERE signal = 'forward_step') AS step
      FROM v GROUP BY variable),
r AS (SELECT *,
             CASE WHEN perm IS NOT NULL THEN rank() OVER (ORDER BY perm DESC NULLS LAST) END AS rk_perm,
             CASE WHEN shap IS NOT NULL THEN rank() OVER (ORDER BY shap DESC NULLS LAST) END AS rk_shap,
             CASE WHEN uplift IS NOT NULL THEN rank() OVER (ORDER BY uplift DESC NULLS LAST) END AS rk_uplift,
             rank() OVER (ORDER BY step ASC NULLS LAST) AS rk_step
      FROM w),
b AS (SELECT *,
             CAST(coalesce(rk_perm, 0) + coalesce(rk_shap, 0) + coalesce(rk_uplift, 0) + coalesce(rk_step, 0)
                  AS DOUBLE) AS borda_sum,
             CAST((rk_perm IS NOT NULL)::INT + (rk_shap IS NOT NULL)::INT + (rk_uplift IS NOT NULL)::INT
                  + (rk_step IS NOT NULL)::INT AS INTEGER) AS n_signals
      FROM r)
SELECT variable, perm, shap, uplift, step, CAST(rk_perm AS INTEGER) AS rk_perm, CAST(rk_shap AS INTEGER) AS rk_shap,
       CAST(rk_uplift AS INTEGER) AS rk_uplift, CAST(rk_step AS INTEGER) AS rk_step, borda_sum, n_signals,
       CAST(rank() OVER (ORDER BY borda_sum) AS INTEGER) AS borda_rank
FROM b
