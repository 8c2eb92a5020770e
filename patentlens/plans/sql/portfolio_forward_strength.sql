-- TTS / CTS / PTS by the plain self-join: citations received by portfolio members up to the focal grant date.
WITH pat AS (
  SELECT patent_id, patent_date,
         coalesce(regexp_matches(title, '(?i)(^|[^\pL])(combustion\s+engine|fuel\s+injection|spark\s+plug|glow\s+plug|ignition\s+timing|valve\s+timing|exhaust\s+gas\s+recirculation|catalytic\s+converter|intake\s+manifold|cylinder\s+head|piston\s+ring|knock\s+sensor|camshaft|crankshaft|turbocharger|diesel)([^\pL]|$)'), false)
         OR coalesce(regexp_matches(abstract, '(?i)(^|[^\pL])(combustion\s+engine|fuel\s+injection|spark\s+plug|glow\s+plug|ignition\s+timing|valve\s+timing|exhaust\s+gas\s+recirculation|catalytic\s+converter|intake\s+manifold|cylinder\s+head|piston\s+ring|knock\s+sensor|camshaft|crankshaft|turbocharger|diesel)([^\pL]|$)'), false) AS in_k
  FROM patent),
own AS (SELECT DISTINCT regexp_replace(a.patent_id, '^\s+|\s+$', '', 'g') AS patent_id, assignee_id FROM patent_assignee a),
owned AS (SELECT own.patent_id, own.assignee_id, pat.patent_date, pat.in_k FROM own JOIN pat USING (patent_id)),
port AS (
  SELECT DISTINCT x.patent_id AS x, x.patent_date AS x_date, y.patent_id AS p, y.in_k
  FROM owned x JOIN owned y ON x.assignee_id = y.assignee_id AND y.patent_date <= x.patent_date
                             AND y.patent_id <> x.patent_id),
cites AS (
  SELECT DISTINCT regexp_replace(patent_id, '^\s+|\s+$', '', 'g') AS z,
         regexp_replace(regexp_replace(citation_patent_id, '^\s+|\s+$', '', 'g'), '^0+', '') AS p
  FROM citation),
received AS (SELECT cites.p, pat.patent_date AS z_date FROM cites JOIN pat ON pat.patent_id = cites.z),
strength AS (
  SELECT port.x, port.p, port.in_k, count(received.z_date) AS f
  FROM port LEFT JOIN received ON received.p = port.p AND received.z_date <= port.x_date
  GROUP BY port.x, port.p, port.in_k)
SELECT pat.patent_id, coalesce(sum(s.f), 0) AS tts, coalesce(sum(s.f) FILTER (WHERE s.in_k), 0) AS cts,
       coalesce(sum(s.f) FILTER (WHERE NOT s.in_k), 0) AS pts
FROM pat LEFT JOIN strength s ON s.x = pat.patent_id
GROUP BY pat.patent_id
