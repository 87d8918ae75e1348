WITH r AS (SELECT DISTINCT ON (seq) * FROM purchase_request ORDER BY seq),
checked AS (
  SELECT r.seq,
         CASE WHEN r.package_id IS NULL OR r.package_id = 0 OR r.client_id IS NULL OR r.client_id = 0
                   OR r.event_id IS NULL OR r.event_id = 0 THEN 'missing_field'
              WHEN k.package_id IS NULL THEN 'not_enrolled'
              WHEN NOT EXISTS (SELECT 1 FROM enrollment n
                               WHERE n.event_id = r.event_id AND n.photographer_id = k.photographer_id) THEN 'not_enrolled'
              WHEN r.client_id NOT IN (SELECT client_id FROM client) THEN 'constraint'
              ELSE 'ok' END AS status
  FROM r LEFT JOIN photo_package k ON k.package_id = r.package_id
)
SELECT seq, status,
       CASE WHEN status = 'ok' THEN (SELECT coalesce(max(purchase_id), 0) FROM purchase)
            + row_number() OVER (PARTITION BY status = 'ok' ORDER BY seq) END AS purchase_id
FROM checked
