-- TKH / CKH / PKH by the plain self-join: distinct earlier-or-same-day patents of any shared owner.
WITH pat AS (
  SELECT patent_id, patent_date,
         coalesce(regexp_matches(title, '(?i)(^|[^\pL])(combustion\s+engine|fuel\s+injection|spark\s+plug|glow\s+plug|ignition\s+timing|valve\s+timing|exhaust\s+gas\s+recirculation|catalytic\s+converter|intake\s+manifold|cylinder\s+head|piston\s+ring|knock\s+sensor|camshaft|crankshaft|turbocharger|diesel)([^\pL]|$)'), false)
         OR coalesce(regexp_matches(abstract, '(?i)(^|[^\pL])(combustion\s+engine|fuel\s+injection|spark\s+plug|glow\s+plug|ignition\s+timing|valve\s+timing|exhaust\s+gas\s+recirculation|catalytic\s+converter|intake\s+manifold|cylinder\s+head|piston\s+ring|knock\s+sensor|camshaft|crankshaft|turbocharger|diesel)([^\pL]|$)'), false) AS in_k
  FROM patent),
own AS (SELECT DISTINCT regexp_replace(a.patent_id, '^\s+|\s+$', '', 'g') AS patent_id, assignee_id FROM patent_assignee a),
owned AS (SELECT own.patent_id, own.assignee_id, pat.patent_date, pat.in_k FROM own JOIN pat USING (patent_id)),
port AS (
  SELECT DISTINCT x.patent_id AS x, y.patent_id AS p, y.in_k
  FROM owned x JOIN owned y ON x.assignee_id = y.assignee_id AND y.patent_date <= x.patent_date
                             AND y.patent_id <> x.patent_id)
SELECT pat.patent_id, count(port.p) AS tkh, count(port.p) FILTER (WHERE port.in_k) AS ckh,
       count(port.p) FILTER (WHERE NOT port.in_k) AS pkh
FROM pat LEFT JOIN port ON port.x = pat.patent_id
GROUP BY pat.patent_id
