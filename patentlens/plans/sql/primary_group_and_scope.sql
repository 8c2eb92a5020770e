-- MF: main-group key of the primary class row; TS: distinct main-group keys.
WITH rows AS (
  SELECT regexp_replace(patent_id, '^\s+|\s+$', '', 'g') AS patent_id, ipc_sequence, section, ipc_class, subclass,
         regexp_replace(main_group, '^0+(.)', '\1') AS mg,
         CASE WHEN main_group IS NULL THEN NULL
              ELSE section || ipc_class || subclass || '/' || regexp_replace(main_group, '^0+(.)', '\1') END AS grp_key
  FROM ipc_class),
prim AS (
  SELECT patent_id, grp_key AS mf FROM (
    SELECT *, row_number() OVER (PARTITION BY patent_id
                                 ORDER BY ipc_sequence, section, ipc_class, subclass, mg NULLS FIRST) AS r
    FROM rows) WHERE r = 1),
ts AS (SELECT patent_id, count(DISTINCT grp_key) AS ts FROM rows GROUP BY patent_id)
SELECT p.patent_id, prim.mf, coalesce(ts.ts, 0) AS ts
FROM patent p LEFT JOIN prim USING (patent_id) LEFT JOIN ts USING (patent_id)
