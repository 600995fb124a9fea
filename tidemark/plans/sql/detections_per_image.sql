WITH {vision_base},
det AS (SELECT DISTINCT run_id, det_id, image_path, split_part(image_path, '/', 1) AS dataset FROM detections),
sets AS (SELECT DISTINCT run_id, dataset FROM det),
cnt AS (SELECT run_id, image_path, count(DISTINCT det_id) AS b FROM det GROUP BY run_id, image_path)
SELECT s.run_id, i.path AS image_path, CAST(coalesce(c.b, 0) AS BIGINT) AS boxes
FROM sets s JOIN img i ON i.dataset = s.dataset AND i.is_image
LEFT JOIN cnt c ON c.run_id = s.run_id AND c.image_path = i.path
