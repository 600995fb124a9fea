WITH {vision_base},
acc AS (SELECT * FROM img WHERE is_image),
hv AS (SELECT dataset, bool_or(split = 'val') AS has_val FROM acc GROUP BY dataset),
mv AS (
  SELECT a.*, row_number() OVER (PARTITION BY a.dataset ORDER BY a.file_name, a.path) AS pos,
         count(*) OVER (PARTITION BY a.dataset) AS n
  FROM acc a JOIN hv USING (dataset) WHERE NOT hv.has_val AND a.split = 'train'
)
SELECT path AS image_path, dataset, stem, split, CASE WHEN pos <= floor(0.2 * n) THEN 'val' ELSE 'train' END AS final_split FROM mv
UNION ALL
SELECT a.path, a.dataset, a.stem, a.split, a.split FROM acc a JOIN hv USING (dataset)
WHERE hv.has_val OR a.split <> 'train'
