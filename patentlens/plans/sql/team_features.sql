-- COL, INV, NC per patent.
WITH a AS (SELECT regexp_replace(patent_id, '^\s+|\s+$', '', 'g') AS patent_id, count(DISTINCT assignee_id) AS n
           FROM patent_assignee GROUP BY 1),
i AS (SELECT regexp_replace(patent_id, '^\s+|\s+$', '', 'g') AS patent_id, count(DISTINCT inventor_id) AS inv
      FROM patent_inventor GROUP BY 1)
SELECT p.patent_id, CASE WHEN coalesce(a.n, 0) >= 2 THEN 1 ELSE 0 END AS col, coalesce(i.inv, 0) AS inv,
       p.num_claims AS nc
FROM patent p LEFT JOIN a USING (patent_id) LEFT JOIN i USING (patent_id)
