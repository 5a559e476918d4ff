SELECT provider_name, base_score, pricing_points, pattern_points,
       CAST(base_score + pricing_points + pattern_points AS INTEGER) AS extended_score
FROM (
  SELECT s.provider_name, s.risk_score AS base_score,
    CAST(CASE WHEN EXISTS (SELECT 1 FROM pricing p WHERE p.priced_disputes > 0 AND p.offer_pct_of_qpa > 500
                           AND p.provider_name IS NOT DISTINCT FROM s.provider_name) THEN 10 ELSE 0 END AS INTEGER) AS pricing_points,
    CAST(5 * ((EXISTS (SELECT 1 FROM spikes x WHERE x.provider_name IS NOT DISTINCT FROM s.provider_name))::INTEGER
            + (EXISTS (SELECT 1 FROM expansion x WHERE x.provider_name IS NOT DISTINCT FROM s.provider_name))::INTEGER
            + (EXISTS (SELECT 1 FROM targeting x WHERE x.provider_name IS NOT DISTINCT FROM s.provider_name))::INTEGER)
         AS INTEGER) AS pattern_points
  FROM scores s)
