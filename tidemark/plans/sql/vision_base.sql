-- Shared definitions of the vision reference statements: file index,
-- label lines and parsed boxes.
img0 AS (
  SELECT path, split_part(path, '/', 1) AS dataset, split_part(path, '/', 2) AS split,
         regexp_extract(path, '([^/]*)$', 1) AS file_name, height, width
  FROM images
),
img AS (
  SELECT *, lower(regexp_extract(file_name, '(\.[^.]*)$', 1)) AS ext,
         regexp_replace(file_name, '\.[^.]*$', '') AS stem,
         lower(regexp_extract(file_name, '(\.[^.]*)$', 1)) IN ('.png', '.jpg', '.jpeg', '.tif') AS is_image
  FROM img0
),
lab AS (
  SELECT path AS label_path, split_part(path, '/', 1) AS dataset, split_part(path, '/', 2) AS split,
         regexp_replace(regexp_extract(path, '([^/]*)$', 1), '\.[^.]*$', '') AS stem, content
  FROM label_files
),
lines AS (
  SELECT dataset, split, stem, label_path, line, CAST(line_no AS INTEGER) AS line_no FROM (
    SELECT *, unnest(string_split(content, chr(10))) AS line,
           unnest(generate_series(1, len(string_split(content, chr(10))))) AS line_no,
           len(string_split(content, chr(10))) AS n_pieces
    FROM lab) t
  WHERE NOT (line_no = n_pieces AND line = '')
),
toks AS (SELECT *, regexp_extract_all(line, '\S+') AS tok FROM lines),
boxes AS (
  SELECT dataset, split, stem, label_path, line_no, CAST(tok[1] AS INTEGER) AS class_id,
         CAST(tok[2] AS DOUBLE) AS x_center, CAST(tok[3] AS DOUBLE) AS y_center,
         CAST(tok[4] AS DOUBLE) AS box_w, CAST(tok[5] AS DOUBLE) AS box_h
  FROM toks
  WHERE len(tok) >= 5
    AND regexp_full_match(tok[1], '[+-]?[0-9]+') AND TRY_CAST(tok[1] AS INTEGER) IS NOT NULL
    AND regexp_full_match(tok[2], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
    AND regexp_full_match(tok[3], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
    AND regexp_full_match(tok[4], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
    AND regexp_full_match(tok[5], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
)
