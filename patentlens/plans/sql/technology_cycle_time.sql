-- TCT: median day lag to cited patents with a known date.
WITH pairs AS (
  SELECT regexp_replace(patent_id, '^\s+|\s+$', '', 'g') AS citing,
         regexp_replace(regexp_replace(citation_patent_id, '^\s+|\s+$', '', 'g'), '^0+', '') AS cited,
         min(citation_date) AS recorded_date
  FROM citation GROUP BY ALL),
lags AS (
  SELECT pr.citing, datediff('day', coalesce(cp.patent_date, pr.recorded_date), zp.patent_date) AS lag
  FROM pairs pr JOIN patent zp ON zp.patent_id = pr.citing
  LEFT JOIN patent cp ON cp.patent_id = pr.cited
  WHERE coalesce(cp.patent_date, pr.recorded_date) IS NOT NULL)
SELECT p.patent_id, CAST(median(l.lag) AS DOUBLE) AS tct, count(l.lag) AS n_dated
FROM patent p LEFT JOIN lags l ON l.citing = p.patent_id
GROUP BY p.patent_id
