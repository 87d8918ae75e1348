SELECT p.event_id, d.photo_id, d.photo_date, d.purchase_id, d.photographer_id, d.path,
       CAST(row_number() OVER (
         PARTITION BY p.event_id ORDER BY d.photo_date DESC NULLS LAST, d.photo_id DESC) AS INTEGER) AS position
FROM delivered_photo d JOIN purchase p ON p.purchase_id = d.purchase_id
WHERE p.event_id IS NOT NULL
