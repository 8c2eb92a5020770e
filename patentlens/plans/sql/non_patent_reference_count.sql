-- SK: other_reference rows per patent of patent.
SELECT p.patent_id, count(r.patent_id) AS sk
FROM patent p LEFT JOIN other_reference r ON regexp_replace(r.patent_id, '^\s+|\s+$', '', 'g') = p.patent_id
GROUP BY p.patent_id
