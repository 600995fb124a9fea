WITH {vision_base},
train AS (SELECT * FROM img WHERE split = 'train'),
fmt AS (SELECT dataset, bool_or(ext = '.png') AS has_png FROM train GROUP BY dataset),
chosen AS (
  SELECT t.* FROM train t JOIN fmt USING (dataset)
  WHERE (has_png AND ext = '.png') OR (NOT has_png AND ext = '.tif')
),
ranked AS (SELECT dataset, path, row_number() OVER (PARTITION BY dataset ORDER BY path) AS rank FROM chosen)
SELECT dataset, CAST(rank AS INTEGER) AS rank, path FROM ranked WHERE rank <= 6
