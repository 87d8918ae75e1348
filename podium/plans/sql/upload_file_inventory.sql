WITH logged AS (
  SELECT regexp_replace(replace(path, '\', '/'), '^/', '') AS path, seq, size_bytes FROM photo_upload
), stored AS (
  SELECT regexp_replace(path, '^/srv/tienda/', '') AS path, size_bytes FROM stored_file
), both_sides AS (
  SELECT path, seq, NULL AS stored_bytes, size_bytes FROM logged
  UNION ALL SELECT path, NULL, size_bytes, size_bytes FROM stored
)
SELECT path,
       CASE WHEN count(stored_bytes) = 0 THEN 'missing' WHEN count(seq) = 0 THEN 'unlogged'
            WHEN min(size_bytes) = max(size_bytes) THEN 'ok' ELSE 'size_differs' END AS status,
       count(DISTINCT seq) AS logged_files, count(stored_bytes) AS stored_files,
       CAST(coalesce(sum(stored_bytes), 0) AS BIGINT) AS stored_bytes
FROM both_sides GROUP BY path
