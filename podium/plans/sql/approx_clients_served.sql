SELECT f.photographer_id,
       CAST((SELECT count(DISTINCT p.client_id) FROM purchase p JOIN photo_package k ON k.package_id = p.package_id
             WHERE k.photographer_id = f.photographer_id) AS DOUBLE) AS clients_estimate
FROM photographer f
