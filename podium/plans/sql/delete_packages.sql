SELECT purchase_id, package_id AS old_package_id
FROM purchase
WHERE package_id IN (SELECT package_id FROM photo_package WHERE price IS NULL OR price = 0)
