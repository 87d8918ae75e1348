WITH files AS (SELECT DISTINCT ON (seq) * FROM photo_upload ORDER BY seq)
SELECT seq, upload_id, photographer_id, purchase_id, kind,
       regexp_replace(replace(path, '\', '/'), '^/', '') AS path,
       CAST(timezone('UTC', uploaded_at) AS DATE) AS photo_date,
       regexp_matches(lower(path), '\.(jpg|jpeg|png|gif|webp)$') AS is_image,
       count(*) OVER (PARTITION BY upload_id) AS files_in_upload
FROM files
