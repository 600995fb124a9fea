WITH {vision_base}
SELECT i.path AS image_path, i.dataset, i.split, i.stem, l.label_path, l.label_path IS NOT NULL AS has_labels
FROM img i LEFT JOIN lab l ON l.dataset = i.dataset AND l.split = i.split AND l.stem = i.stem
WHERE i.is_image
