SELECT f.photographer_id,
       CAST(coalesce((SELECT sum(k.price) FROM purchase p JOIN photo_package k ON k.package_id = p.package_id
                      WHERE k.photographer_id = f.photographer_id), 0) AS DECIMAL(20,2)) AS total_revenue
FROM photographer f
