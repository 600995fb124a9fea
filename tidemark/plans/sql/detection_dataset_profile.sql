WITH {vision_base},
stems AS (SELECT DISTINCT dataset, split, stem FROM lab)
SELECT i.dataset, i.split, count(*) AS file_count,
       count(*) FILTER (WHERE is_image) AS image_count,
       count(*) FILTER (WHERE is_image AND height IS NULL) AS unreadable,
       coalesce(list_sort(list(DISTINCT ext) FILTER (WHERE is_image)), []) AS formats,
       count(DISTINCT struct_pack(h := height, w := width)) FILTER (WHERE is_image AND height IS NOT NULL) AS sizes,
       count(*) FILTER (WHERE is_image AND s.stem IS NOT NULL) AS labelled
FROM img i LEFT JOIN stems s ON s.dataset = i.dataset AND s.split = i.split AND s.stem = i.stem
GROUP BY i.dataset, i.split
