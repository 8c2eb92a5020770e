-- Five-year forward citations and top-T labels with linear-interpolated percentile cut-offs.
WITH pairs AS (
  SELECT DISTINCT regexp_replace(patent_id, '^\s+|\s+$', '', 'g') AS citing,
         regexp_replace(regexp_replace(citation_patent_id, '^\s+|\s+$', '', 'g'), '^0+', '') AS cited
  FROM citation),
fw AS (
  SELECT x.patent_id, count(z.patent_id) AS forward_k
  FROM patent x LEFT JOIN pairs ON pairs.cited = x.patent_id
  LEFT JOIN patent z ON z.patent_id = pairs.citing AND z.patent_date > x.patent_date
                     AND z.patent_date <= CAST(x.patent_date + INTERVAL 60 MONTH AS DATE)
  GROUP BY x.patent_id),
thr AS (
  SELECT 5 AS label_pct, quantile_cont(forward_k, 0.95) AS threshold FROM fw
  UNION ALL SELECT 10, quantile_cont(forward_k, 0.90) FROM fw
  UNION ALL SELECT 15, quantile_cont(forward_k, 0.85) FROM fw
  UNION ALL SELECT 20, quantile_cont(forward_k, 0.80) FROM fw)
SELECT fw.patent_id, thr.label_pct, fw.forward_k, CAST(thr.threshold AS DOUBLE) AS threshold,
       CASE WHEN fw.forward_k >= thr.threshold THEN 1 ELSE 0 END AS y
FROM fw CROSS JOIN thr
