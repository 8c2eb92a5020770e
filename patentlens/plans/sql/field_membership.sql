-- Clean (patent, field) memberships: trimmed tokens of one or two ASCII digits, zero-padded to two.
WITH toks AS (
  SELECT patent_id, regexp_replace(tok, '^\s+|\s+$', '', 'g') AS tok
  FROM (SELECT patent_id, unnest(string_split(fields, ',')) AS tok FROM patent WHERE fields IS NOT NULL)),
d AS (
  SELECT DISTINCT patent_id, lpad(tok, 2, '0') AS field FROM toks WHERE regexp_full_match(tok, '[0-9]{1,2}'))
SELECT patent_id, field, CAST(count(*) OVER (PARTITION BY patent_id) AS INTEGER) AS n_fields FROM d
