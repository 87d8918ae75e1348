SELECT photo_id, purchase_id AS old_purchase_id
FROM delivered_photo
WHERE purchase_id IN (SELECT purchase_id FROM purchase WHERE client_id IS NULL AND package_id IS NULL)
