SELECT d.purchase_id, d.photo_id, '/' || coalesce(regexp_replace(d.path, '^/', ''), '') AS url
FROM delivered_photo d
WHERE d.purchase_id IN (SELECT purchase_id FROM purchase)
