WITH pairs AS (
  SELECT DISTINCT p.event_id, k.photographer_id
  FROM purchase p LEFT JOIN photo_package k ON k.package_id = p.package_id
)
SELECT event_id, photographer_id,
       CASE WHEN event_id IS NULL OR photographer_id IS NULL THEN 'missing_field'
            WHEN event_id NOT IN (SELECT event_id FROM sport_event)
              OR photographer_id NOT IN (SELECT photographer_id FROM photographer) THEN 'constraint'
            WHEN EXISTS (SELECT 1 FROM enrollment n
                         WHERE n.event_id = pairs.event_id AND n.photographer_id = pairs.photographer_id) THEN 'duplicate'
            ELSE 'ok' END AS status
FROM pairs
