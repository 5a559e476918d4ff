WITH kept AS (
  SELECT * FROM current
  WHERE state IN ('TX') AND quarter IN ('2024-Q1', '2024-Q2', '2024-Q3', '2024-Q4'))
SELECT * FROM @providers(kept)
