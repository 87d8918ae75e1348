SELECT k.package_id, p.photographer_id, p.name, p.price, p.coverage, p.description,
       p.package_id IS NOT NULL AS found
FROM (SELECT DISTINCT package_id FROM purchase WHERE package_id IS NOT NULL) k
LEFT JOIN photo_package p ON p.package_id = k.package_id
