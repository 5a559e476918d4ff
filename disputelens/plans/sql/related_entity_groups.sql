WITH RECURSIVE edges AS (
  SELECT DISTINCT '0' || provider_name AS a, '1' || provider_npi AS b FROM current
  WHERE provider_name IS NOT NULL AND regexp_full_match(provider_npi, '[0-9]{10}')),
links AS (SELECT a AS x, b AS y FROM edges UNION SELECT b, a FROM edges),
nodes AS (
  SELECT DISTINCT '0' || provider_name AS node FROM current WHERE provider_name IS NOT NULL
  UNION SELECT x FROM links),
labels(node, label) USING KEY (node) AS (
  SELECT node, node FROM nodes
  UNION
  SELECT l.y, min(r.label) FROM recurring.labels r JOIN links l ON r.node = l.x
  GROUP BY l.y
  HAVING min(r.label) < (SELECT label FROM recurring.labels o WHERE o.node = l.y)),
sizes AS (
  SELECT label, count(*) FILTER (WHERE node LIKE '0%') AS group_names,
         count(*) FILTER (WHERE node LIKE '1%') AS group_npis
  FROM labels GROUP BY label)
SELECT substr(l.node, 2) AS provider_name, substr(l.label, 2) AS group_id,
       s.group_names, s.group_npis
FROM labels l JOIN sizes s ON l.label = s.label
WHERE l.node LIKE '0%'
