SELECT c.client_id,
       (SELECT count(*) FROM purchase p WHERE p.client_id = c.client_id) AS purchases,
       CAST(coalesce((SELECT sum(k.price) FROM purchase p JOIN photo_package k ON k.package_id = p.package_id
                      WHERE p.client_id = c.client_id), 0) AS DECIMAL(20,2)) AS spend,
       (SELECT min(purchase_date) FROM purchase p WHERE p.client_id = c.client_id) AS first_purchase,
       (SELECT max(purchase_date) FROM purchase p WHERE p.client_id = c.client_id) AS last_purchase
FROM client c
