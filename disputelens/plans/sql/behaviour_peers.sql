WITH profile AS (
  SELECT p.provider_name, p.total_disputes AS a, p.states_count AS b, p.win_rate AS c, p.batch_rate AS d, i.offer_pct AS e
  FROM @providers(current) p JOIN bench i USING (provider_name)
  WHERE p.win_rate IS NOT NULL AND p.batch_rate IS NOT NULL AND i.offer_pct IS NOT NULL),
scaled AS (
  SELECT provider_name, (a - avg(a) OVER ()) / stddev_pop(a) OVER () AS a, (b - avg(b) OVER ()) / stddev_pop(b) OVER () AS b,
    (c - avg(c) OVER ()) / stddev_pop(c) OVER () AS c, (d - avg(d) OVER ()) / stddev_pop(d) OVER () AS d,
    (e - avg(e) OVER ()) / stddev_pop(e) OVER () AS e
  FROM profile),
pairs AS (
  SELECT x.provider_name, y.provider_name AS peer_name,
    round(sqrt((x.a-y.a)**2 + (x.b-y.b)**2 + (x.c-y.c)**2 + (x.d-y.d)**2 + (x.e-y.e)**2), 6) AS distance
  FROM scaled x JOIN scaled y ON x.provider_name <> y.provider_name)
SELECT provider_name, row_number() OVER (PARTITION BY provider_name ORDER BY distance, peer_name) AS place, peer_name, distance
FROM pairs QUALIFY place <= 10
