SELECT provider_name, total_disputes, win_rate,
  CAST((CASE WHEN total_disputes > 10000 THEN 30 WHEN total_disputes > 1000 THEN 15 ELSE 0 END)
     + (CASE WHEN batch_rate > 90 THEN 20 ELSE 0 END)
     + (CASE WHEN states_count > 10 THEN 15 ELSE 0 END)
     + (CASE WHEN win_rate > 95 THEN 10 ELSE 0 END) AS INTEGER) AS risk_score,
  concat_ws(' | ',
     CASE WHEN total_disputes > 10000 THEN 'EXTREME VOLUME' WHEN total_disputes > 1000 THEN 'HIGH VOLUME' END,
     CASE WHEN batch_rate > 90 THEN 'BATCH EXPLOITATION' END,
     CASE WHEN states_count > 10 THEN 'MULTI-JURISDICTION' END,
     CASE WHEN win_rate > 95 THEN 'ANOMALOUS WIN RATE' END) AS indicators
FROM providers
