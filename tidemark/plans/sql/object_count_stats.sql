WITH {vision_base},
c AS (
  SELECT dataset, split, CASE WHEN content = '' THEN 0
         ELSE len(string_split(content, chr(10))) - CASE WHEN ends_with(content, chr(10)) THEN 1 ELSE 0 END END AS n
  FROM lab
)
SELECT dataset, count(*) AS files, CAST(sum(n) AS BIGINT) AS total, avg(n) AS mean, stddev_pop(n) AS std,
       CAST(min(n) AS BIGINT) AS min, CAST(max(n) AS BIGINT) AS max
FROM c WHERE split = 'train' GROUP BY dataset
