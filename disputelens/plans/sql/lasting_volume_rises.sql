-- Differences are compared times 5040 squared, which every product of two shares of up to ten quarters divides.
WITH dated AS (
  SELECT provider_name, substr(quarter, 1, 4)::INT * 4 + substr(quarter, 7, 1)::INT - 1 AS qi FROM current),
grid AS (
  SELECT p.provider_name, q.qi, count(d.qi) AS n
  FROM (SELECT DISTINCT provider_name FROM dated WHERE provider_name IS NOT NULL) p
  CROSS JOIN (SELECT unnest(range(min(qi), max(qi) + 1)) AS qi FROM dated) q
  LEFT JOIN dated d ON d.provider_name = p.provider_name AND d.qi = q.qi
  GROUP BY ALL),
sides AS (
  SELECT *, count(*) OVER b AS nb, sum(n) OVER b AS sb, max(n) OVER b AS top, count(*) OVER a AS na, sum(n) OVER a AS sa,
    min(n) OVER a AS low
  FROM grid WINDOW b AS (PARTITION BY provider_name ORDER BY qi ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
    a AS (PARTITION BY provider_name ORDER BY qi ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))
SELECT provider_name, (qi // 4) || '-Q' || (qi % 4 + 1) AS since_quarter, sb / nb AS before_avg, sa / na AS after_avg
FROM sides WHERE nb >= 2 AND na >= 2 AND low > top AND sb > 0 AND sa * nb > 3 * sb * na
QUALIFY row_number() OVER (PARTITION BY provider_name ORDER BY (sa * nb - sb * na) * (5040 * 5040 // (na * nb)) DESC, qi) = 1
