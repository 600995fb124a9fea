SELECT run_id, weights_path FROM (
  SELECT run_id, list_min(list_filter(artifact_paths, lambda p: starts_with(p, 'model/') AND ends_with(p, 'best.pt'))) AS weights_path
  FROM runs) t
WHERE weights_path IS NOT NULL
