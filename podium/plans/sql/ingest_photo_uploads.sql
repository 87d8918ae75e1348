WITH files AS (SELECT DISTINCT ON (seq) * FROM photo_upload ORDER BY seq),
uploads AS (
  SELECT upload_id, count(*) AS files, max(kind) AS kind, max(photographer_id) AS photographer_id,
         max(purchase_id) AS purchase_id,
         bool_or(NOT regexp_matches(lower(path), '\.(jpg|jpeg|png|gif|webp)$')) AS non_image
  FROM files GROUP BY upload_id
), routed AS (
  SELECT *, CASE WHEN kind = 'perfil' THEN 'profile' WHEN kind = 'entrega' THEN 'delivery'
                 ELSE 'portfolio' END AS target
  FROM uploads
)
SELECT upload_id, target, files,
       CASE WHEN files > 50 THEN 'too_many_files'
            WHEN photographer_id IS NULL OR (target = 'delivery' AND purchase_id IS NULL) THEN 'missing_field'
            WHEN photographer_id NOT IN (SELECT photographer_id FROM photographer)
              OR (target = 'delivery' AND purchase_id NOT IN (SELECT purchase_id FROM purchase)) THEN 'constraint'
            WHEN target = 'delivery' AND non_image THEN 'invalid_file'
            ELSE 'ok' END AS status
FROM routed
