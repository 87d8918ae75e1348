SELECT p.purchase_id, k.photographer_id, p.event_id
FROM purchase p JOIN photo_package k ON k.package_id = p.package_id
WHERE p.event_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM enrollment n WHERE n.event_id = p.event_id AND n.photographer_id = k.photographer_id)
