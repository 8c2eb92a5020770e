-- PK: distinct cleaned cited ids per patent of patent.
WITH pairs AS (
  SELECT DISTINCT regexp_replace(patent_id, '^\s+|\s+$', '', 'g') AS citing,
         regexp_replace(regexp_replace(citation_patent_id, '^\s+|\s+$', '', 'g'), '^0+', '') AS cited
  FROM citation)
SELECT p.patent_id, count(pr.cited) AS pk
FROM patent p LEFT JOIN pairs pr ON pr.citing = p.patent_id
GROUP BY p.patent_id
