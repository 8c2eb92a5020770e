-- CTO / STO: 1 - sum of squared shares of the cited patents' primary subclass / main group.
WITH rows AS (
  SELECT regexp_replace(patent_id, '^\s+|\s+$', '', 'g') AS patent_id, ipc_sequence, section, ipc_class, subclass,
         section || ipc_class || subclass AS sub_key,
         regexp_replace(main_group, '^0+(.)', '\1') AS mg,
         CASE WHEN main_group IS NULL THEN NULL
              ELSE section || ipc_class || subclass || '/' || regexp_replace(main_group, '^0+(.)', '\1') END AS grp_key
  FROM ipc_class),
prim AS (
  SELECT patent_id, sub_key, grp_key FROM (
    SELECT *, row_number() OVER (PARTITION BY patent_id
                                 ORDER BY ipc_sequence, section, ipc_class, subclass, mg NULLS FIRST) AS r
    FROM rows) WHERE r = 1),
pairs AS (
  SELECT DISTINCT regexp_replace(patent_id, '^\s+|\s+$', '', 'g') AS citing,
         regexp_replace(regexp_replace(citation_patent_id, '^\s+|\s+$', '', 'g'), '^0+', '') AS cited
  FROM citation),
cited AS (SELECT pairs.citing, prim.sub_key, prim.grp_key FROM pairs JOIN prim ON prim.patent_id = pairs.cited),
sub AS (SELECT citing, 1 - sum(s * s) AS cto FROM (
          SELECT citing, count(*) / sum(count(*)) OVER (PARTITION BY citing) AS s FROM cited GROUP BY citing, sub_key)
        GROUP BY citing),
grp AS (SELECT citing, 1 - sum(s * s) AS sto FROM (
          SELECT citing, count(*) / sum(count(*)) OVER (PARTITION BY citing) AS s FROM cited
          WHERE grp_key IS NOT NULL GROUP BY citing, grp_key)
        GROUP BY citing)
SELECT p.patent_id, sub.cto, grp.sto
FROM patent p LEFT JOIN sub ON sub.citing = p.patent_id LEFT JOIN grp ON grp.citing = p.patent_id
