WITH {experiments_base},
scored AS (
  SELECT r.experiment_id, r.run_id, r.start_time,
    coalesce(m.value, p.value, c.value) AS score,
    CASE WHEN m.value IS NOT NULL THEN 'metrics/mAP50(B)'
         WHEN p.value IS NOT NULL THEN 'metrics/precision(B)'
         WHEN c.value IS NOT NULL THEN 'metrics/recall(B)' END AS score_key
  FROM runs r
  LEFT JOIN latest m ON m.run_id = r.run_id AND m.key = 'metrics/mAP50(B)'
  LEFT JOIN latest p ON p.run_id = r.run_id AND p.key = 'metrics/precision(B)'
  LEFT JOIN latest c ON c.run_id = r.run_id AND c.key = 'metrics/recall(B)'
  WHERE starts_with(r.experiment_name, 'cells_detector')
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY experiment_id ORDER BY score DESC, start_time DESC, run_id) AS rn
  FROM scored WHERE score IS NOT NULL
)
SELECT experiment_id, run_id, score, score_key FROM ranked WHERE rn = 1
