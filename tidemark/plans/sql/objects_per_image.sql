WITH {vision_base}
SELECT dataset, split, stem,
       CAST(CASE WHEN content = '' THEN 0
                 ELSE len(string_split(content, chr(10))) - CASE WHEN ends_with(content, chr(10)) THEN 1 ELSE 0 END END AS BIGINT) AS object_count
FROM lab
